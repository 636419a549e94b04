-- Trading totalled per market, event and category, and overall.
WITH categories AS (
    SELECT slug AS event_slug, nullif(lower(trim(category, ' ')), '') AS category
    FROM market_events
    QUALIFY row_number() OVER (PARTITION BY slug ORDER BY created_at DESC, id DESC) = 1
),
priced AS (
    SELECT coalesce(category, 'unknown') AS category, event_slug, slug, proxy_wallet,
           size::DECIMAL(20, 6) * price AS value
    FROM trades LEFT JOIN categories USING (event_slug)
    WHERE size IS NOT NULL AND price IS NOT NULL
)
SELECT CASE WHEN grouping(category) = 1 THEN 'total'
            WHEN grouping(event_slug) = 1 THEN 'category'
            WHEN grouping(slug) = 1 THEN 'event'
            ELSE 'market' END AS level,
       category, event_slug, slug, count(*) AS trades, count(DISTINCT proxy_wallet) AS wallets,
       sum(value)::DOUBLE AS traded_value
FROM priced
GROUP BY ROLLUP (category, event_slug, slug)
HAVING count(*) > 0
