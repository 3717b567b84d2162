-- Modules whose archive metadata no longer matches the current HEAD answer.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY module_id ORDER BY recorded_at DESC, entry_id DESC) AS rn
    FROM catalog_entries WHERE module_id IS NOT NULL) WHERE rn = 1
),
heads AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, recorded_at DESC, status DESC NULLS LAST, error DESC NULLS LAST, location DESC NULLS LAST, final_url DESC NULLS LAST, content_type DESC NULLS LAST, content_length DESC NULLS LAST, etag DESC NULLS LAST, last_modified DESC NULLS LAST, site DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM responses) WHERE method = 'HEAD') WHERE rn = 1
),
mods AS (
  SELECT module_id, zip_etag, zip_size,
    CASE WHEN coalesce(zip_http_url, '') <> '' THEN zip_http_url
         WHEN coalesce(source_url, '') <> '' THEN source_url END AS archive_url
  FROM cur
)
SELECT m.module_id, m.archive_url, m.zip_etag, h.etag AS current_etag,
  CASE
    WHEN h.url IS NULL THEN 'missing'
    WHEN h.status IS NULL OR h.status <> 200 THEN 'gone'
    WHEN coalesce(h.etag, '') <> coalesce(m.zip_etag, '')
      OR coalesce(CAST(h.content_length AS VARCHAR), '') <> coalesce(m.zip_size, '') THEN 'changed'
    ELSE 'current'
  END AS state
FROM mods m LEFT JOIN heads h ON h.url = m.archive_url
WHERE m.archive_url IS NOT NULL
