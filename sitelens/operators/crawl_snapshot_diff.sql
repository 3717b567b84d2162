WITH snapshots AS (
    SELECT site, saved_at, lag(saved_at) OVER (PARTITION BY site ORDER BY saved_at) AS prev_saved_at
    FROM (SELECT DISTINCT site, saved_at FROM snapshot_urls)
),
typed AS (
    SELECT site, saved_at, url, max(regexp_replace(coalesce(content_type, ''), '^\s+|\s+$', '', 'g')) AS kind
    FROM snapshot_urls
    GROUP BY ALL
),
newer AS (SELECT t.*, s.prev_saved_at FROM typed t JOIN snapshots s USING (site, saved_at) WHERE s.prev_saved_at IS NOT NULL),
older AS (
    SELECT t.site, s.saved_at, t.url, t.kind, s.prev_saved_at
    FROM typed t JOIN snapshots s ON s.site = t.site AND s.prev_saved_at = t.saved_at
)
SELECT
    coalesce(n.site, o.site) AS site,
    coalesce(n.saved_at, o.saved_at) AS saved_at,
    coalesce(n.url, o.url) AS url,
    coalesce(n.prev_saved_at, o.prev_saved_at) AS prev_saved_at,
    CASE WHEN o.url IS NULL THEN 'added' WHEN n.url IS NULL THEN 'removed' ELSE 'retyped' END AS change,
    o.kind AS old_type,
    n.kind AS new_type
FROM newer n FULL JOIN older o ON n.site = o.site AND n.saved_at = o.saved_at AND n.url = o.url
WHERE n.kind IS DISTINCT FROM o.kind
