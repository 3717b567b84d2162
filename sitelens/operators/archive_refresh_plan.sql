-- Flagged modules with an archive: download when its zip file is missing,
-- expand when its folder holds under 100 KiB; numbered in category order.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY module_id ORDER BY recorded_at DESC, entry_id DESC) AS rn
    FROM catalog_entries WHERE module_id IS NOT NULL) WHERE rn = 1
),
mig AS (
  SELECT module_id, category, moddir,
    CASE WHEN coalesce(zip_http_url, '') <> '' THEN zip_http_url ELSE source_url END AS source_url,
    coalesce(requires_update = 'True', false) AS flagged
  FROM cur
),
plan AS (
  SELECT module_id, category, moddir, source_url,
         'tree/' || category || '/' || moddir || '/' AS dest_dir
  FROM mig WHERE flagged AND coalesce(source_url, '') <> ''
)
SELECT p.module_id, p.category, p.moddir, p.source_url, p.dest_dir,
  NOT EXISTS (SELECT 1 FROM saved_files s
              WHERE s.path = 'zip-files/' || regexp_extract(p.source_url, '[^/]*$')) AS download,
  coalesce((SELECT sum(n_bytes) FROM saved_files s WHERE starts_with(s.path, p.dest_dir)), 0) < 102400 AS expand,
  row_number() OVER (ORDER BY p.category NULLS FIRST, p.moddir NULLS FIRST, p.module_id NULLS FIRST) AS ord
FROM plan p
