-- Markets numbered by volume, overall and per category.
WITH categories AS (
    SELECT slug AS event_slug, nullif(lower(trim(category, ' ')), '') AS category
    FROM market_events
    QUALIFY row_number() OVER (PARTITION BY slug ORDER BY created_at DESC, id DESC) = 1
),
latest_events AS (
    SELECT condition_id, last(event_slug ORDER BY trade_time, transaction_hash, proxy_wallet) AS event_slug
    FROM trades WHERE event_slug IS NOT NULL GROUP BY condition_id
),
categorized AS (
    SELECT market_id, created_at, market_slug, coalesce(category, 'unknown') AS category, volume_num
    FROM markets LEFT JOIN latest_events USING (condition_id) LEFT JOIN categories USING (event_slug)
)
SELECT *, row_number() OVER (ORDER BY volume_num DESC NULLS LAST, market_id, created_at) AS overall_rank,
       row_number() OVER (
           PARTITION BY category ORDER BY volume_num DESC NULLS LAST, market_id, created_at
       ) AS category_rank
FROM categorized
