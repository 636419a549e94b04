-- Each event's runs of snapshots with the same status flags.
WITH marked AS (
    SELECT id, created_at, active, closed, archived, featured, [active, closed, archived, featured] AS status,
           status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY created_at) AS starts
    FROM market_events
),
numbered AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY id ORDER BY created_at) AS period_no FROM marked)
SELECT id, period_no, active, closed, archived, featured, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY id ORDER BY period_no) AS valid_to, count(*) AS snapshots
FROM numbered
GROUP BY id, period_no, active, closed, archived, featured
