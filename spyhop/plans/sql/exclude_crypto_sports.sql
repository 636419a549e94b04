-- The trades outside crypto and sports.
WITH categories AS (
    SELECT slug AS event_slug, nullif(lower(trim(category, ' ')), '') AS category
    FROM market_events
    QUALIFY row_number() OVER (PARTITION BY slug ORDER BY created_at DESC, id DESC) = 1
)
SELECT trade_time, proxy_wallet, condition_id, transaction_hash, slug, event_slug,
       coalesce(c.category, 'unknown') AS category
FROM trades LEFT JOIN categories c USING (event_slug)
WHERE c.category IS NULL OR c.category NOT IN ('crypto', 'sports')
