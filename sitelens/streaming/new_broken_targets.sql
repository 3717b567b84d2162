-- URLs whose current HEAD answer is broken, with their broken history.
WITH heads AS (SELECT DISTINCT * FROM responses WHERE method = 'HEAD'),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, recorded_at DESC, status DESC NULLS LAST, error DESC NULLS LAST, location DESC NULLS LAST, final_url DESC NULLS LAST, content_type DESC NULLS LAST, content_length DESC NULLS LAST, etag DESC NULLS LAST, last_modified DESC NULLS LAST, site DESC NULLS LAST) AS rn FROM heads) WHERE rn = 1
),
broken AS (
  SELECT url, min(fetched_at) AS first_broken_at, count(*) AS broken_answers
  FROM heads WHERE status IS NULL OR status >= 400 GROUP BY url
)
SELECT l.url, l.site, b.first_broken_at, b.broken_answers, l.status AS last_status, l.error AS last_error
FROM latest l JOIN broken b USING (url)
WHERE l.status IS NULL OR l.status >= 400
