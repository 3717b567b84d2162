-- Archive URL moved into source_url when present; flag as boolean.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY module_id ORDER BY recorded_at DESC, entry_id DESC) AS rn
    FROM catalog_entries WHERE module_id IS NOT NULL) WHERE rn = 1
)
SELECT module_id, perma_ref,
  CASE WHEN coalesce(zip_http_url, '') <> '' THEN '' ELSE zip_http_url END AS zip_http_url,
  CASE WHEN coalesce(zip_http_url, '') <> '' THEN zip_http_url ELSE source_url END AS source_url,
  coalesce(requires_update = 'True', false) AS requires_update
FROM cur
