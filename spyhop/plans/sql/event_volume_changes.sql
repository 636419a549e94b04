-- Reported volume growth between snapshots against the trades collected in that time.
WITH valued AS (SELECT *, size::DECIMAL(20, 6) * price AS value FROM trades),
intervals AS (
    SELECT id, created_at, slug, lag(created_at) OVER history AS previous_at,
           volume - lag(volume) OVER history AS change
    FROM market_events
    WHERE volume IS NOT NULL
    WINDOW history AS (PARTITION BY id ORDER BY created_at)
    QUALIFY previous_at IS NOT NULL
)
SELECT id, i.created_at, i.slug, previous_at, change::DOUBLE AS volume_change, count(value) AS trades,
       coalesce(sum(value), 0)::DOUBLE AS traded_value, (change - coalesce(sum(value), 0))::DOUBLE AS unexplained
FROM intervals i LEFT JOIN valued ON event_slug = i.slug AND trade_time > previous_at AND trade_time <= i.created_at
GROUP BY id, i.created_at, i.slug, previous_at, change
