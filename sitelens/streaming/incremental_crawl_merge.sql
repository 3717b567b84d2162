-- Final crawl state per (site, url) after every capture has arrived.
SELECT site, url, count(*) AS captures, bool_or(html IS NOT NULL) AS parsed,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       arg_min(capture_id, (fetched_at, capture_id)) AS first_capture_id
FROM captures GROUP BY site, url
