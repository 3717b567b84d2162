-- Current answer per (url, method): the latest fetch among distinct rows (ties
-- ranked by recording time, then the other fields with NULL lowest), and
-- the number of distinct rows.
WITH d AS (SELECT DISTINCT * FROM responses),
r AS (
  SELECT *,
         row_number() OVER (PARTITION BY url, method ORDER BY fetched_at DESC, recorded_at DESC, status DESC NULLS LAST, error DESC NULLS LAST, location DESC NULLS LAST, final_url DESC NULLS LAST, content_type DESC NULLS LAST, content_length DESC NULLS LAST, etag DESC NULLS LAST, last_modified DESC NULLS LAST, site DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY url, method) AS attempts
  FROM d
)
SELECT url, method, site, status, content_type, content_length, location, etag,
       last_modified, final_url, error, fetched_at, attempts
FROM r WHERE rn = 1
