-- Captures, failures and first-seen URLs per site and UTC day.
WITH firsts AS (
  SELECT site, url, arg_min(fetched_at, (fetched_at, capture_id)) AS first_at
  FROM captures GROUP BY site, url
),
daily AS (
  SELECT site, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS captures,
         count(*) FILTER (WHERE html IS NULL) AS failed
  FROM captures GROUP BY 1, 2
),
new AS (
  SELECT site, CAST(timezone('UTC', first_at) AS DATE) AS day, count(*) AS new_urls FROM firsts GROUP BY 1, 2
)
SELECT d.site, d.day, d.captures, d.failed, coalesce(n.new_urls, 0) AS new_urls
FROM daily d LEFT JOIN new n USING (site, day)
