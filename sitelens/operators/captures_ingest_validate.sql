-- Each capture with the first failed check: no HTML, a scheme other than
-- http(s), an authority not allowed for the site, or a repeat of an earlier
-- capture with HTML.
WITH hosts AS (SELECT DISTINCT site, netloc FROM crawl_hosts),
firsts AS (
  SELECT site, url, fetched_at AS ff, capture_id AS fc FROM (
    SELECT *, row_number() OVER (PARTITION BY site, url ORDER BY fetched_at, capture_id) AS rn
    FROM captures WHERE html IS NOT NULL) WHERE rn = 1
),
c AS (
  SELECT c.*, CASE WHEN strpos(c.url, '://') > 0
                   THEN regexp_extract(c.url, '://([^/?#]*)', 1) END AS auth
  FROM captures c
),
r AS (
  SELECT c.capture_id, c.site, c.url,
    CASE
      WHEN c.html IS NULL THEN 'no_html'
      WHEN NOT (lower(c.url) LIKE 'http://%' OR lower(c.url) LIKE 'https://%') THEN 'bad_scheme'
      WHEN NOT EXISTS (SELECT 1 FROM hosts h WHERE h.site = c.site AND h.netloc = c.auth) THEN 'host_mismatch'
      WHEN f.ff IS NOT NULL AND (c.fetched_at > f.ff OR (c.fetched_at = f.ff AND c.capture_id > f.fc)) THEN 'repeat'
    END AS reason
  FROM c LEFT JOIN firsts f ON f.site = c.site AND f.url = c.url
)
SELECT capture_id, site, url, reason IS NULL AS valid, reason FROM r
