-- Whale trades with their event's liquidity as last seen before them.
WITH valued AS (SELECT *, size::DECIMAL(20, 6) * price AS value FROM trades),
-- No value lies between a percentile and the value just below it, so either one tells whales apart.
bars AS (
    SELECT slug, list(value ORDER BY value)[(count(*) - 1) * 9 // 10 + 1] AS bar
    FROM valued WHERE value IS NOT NULL GROUP BY slug
),
flagged AS (SELECT *, coalesce(value > bar, false) AS is_whale FROM valued LEFT JOIN bars USING (slug))
SELECT trade_time, proxy_wallet, condition_id, transaction_hash, event_slug, value::DOUBLE AS trade_value,
       e.created_at AS snapshot_at, liquidity,
       if(liquidity > 0, 100 * value::DOUBLE / liquidity::DOUBLE, NULL) AS liquidity_percent
FROM flagged LEFT JOIN market_events e ON e.slug = event_slug AND e.created_at <= trade_time
WHERE is_whale
QUALIFY row_number() OVER (
    PARTITION BY trade_time, proxy_wallet, condition_id, transaction_hash ORDER BY e.created_at DESC, e.id DESC
) = 1
