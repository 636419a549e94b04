-- Each market's stored volume against the trades held.
WITH valued AS (SELECT *, size::DECIMAL(20, 6) * price AS value FROM trades),
held AS (
    SELECT market_id, m.created_at, market_slug, volume_num, count(value) AS trades, coalesce(sum(value), 0) AS total
    FROM markets m LEFT JOIN valued ON slug = market_slug
    GROUP BY ALL
)
SELECT * EXCLUDE (total), total::DOUBLE AS traded_value,
       if(volume_num > 0, total::DOUBLE / volume_num::DOUBLE, NULL) AS coverage,
       CASE WHEN volume_num IS NULL OR volume_num <= 0 THEN 'no_volume'
            WHEN total > volume_num THEN 'stale'
            ELSE 'ok' END AS status
FROM held
