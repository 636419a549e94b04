-- The newest snapshot of each event.
SELECT id, slug, title, category, active, closed, archived, end_date, liquidity, volume, open_interest,
       min(created_at) OVER history AS first_seen, created_at AS last_seen, count(*) OVER history AS snapshots
FROM market_events
WINDOW history AS (PARTITION BY id)
QUALIFY created_at = max(created_at) OVER history
