-- Current record per module id (newest recorded_at, then entry_id) and the
-- number of its versions.
SELECT module_id, entry_id, perma_ref, moddir, category, title, lang, zip_http_url,
       zip_size, zip_etag, source_url, requires_update, recorded_at, versions
FROM (
  SELECT *,
         row_number() OVER (PARTITION BY module_id ORDER BY recorded_at DESC, entry_id DESC) AS rn,
         count(*) OVER (PARTITION BY module_id) AS versions
  FROM catalog_entries WHERE module_id IS NOT NULL)
WHERE rn = 1
