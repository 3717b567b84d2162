-- Responses and bytes per site, UTC hour of fetch and status class.
SELECT site, date_trunc('hour', timezone('UTC', fetched_at)) AS window_start,
  CASE WHEN status IS NULL THEN 'error'
       WHEN status BETWEEN 200 AND 299 THEN '2xx'
       WHEN status BETWEEN 300 AND 399 THEN '3xx'
       WHEN status BETWEEN 400 AND 499 THEN '4xx'
       WHEN status BETWEEN 500 AND 599 THEN '5xx'
       ELSE 'other' END AS status_class,
  count(*) AS responses, sum(coalesce(content_length, 0)) AS bytes
FROM responses GROUP BY 1, 2, 3
