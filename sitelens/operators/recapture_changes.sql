-- URLs captured at least twice with HTML, and whether the HTML changed.
SELECT site, url, count(*) AS captures, count(DISTINCT html) AS versions,
       count(DISTINCT html) > 1 AS changed, min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM captures WHERE html IS NOT NULL
GROUP BY site, url HAVING count(*) >= 2
