-- Whale purchases followed within a day by a rise of at least 0.20.
WITH valued AS (SELECT *, size::DECIMAL(20, 6) * price AS value FROM trades),
-- No value lies between a percentile and the value just below it, so either one tells whales apart.
bars AS (
    SELECT slug, list(value ORDER BY value)[(count(*) - 1) * 9 // 10 + 1] AS bar
    FROM valued WHERE value IS NOT NULL GROUP BY slug
),
flagged AS (SELECT *, coalesce(value > bar, false) AS is_whale FROM valued LEFT JOIN bars USING (slug))
SELECT w.trade_time, w.proxy_wallet, w.condition_id, w.transaction_hash, w.slug, w.asset, w.price,
       w.value::DOUBLE AS trade_value, l.trade_time AS later_time, l.price AS later_price,
       (l.price - w.price)::DOUBLE AS price_rise, (w.size::DECIMAL(20, 6) * (l.price - w.price))::DOUBLE AS paper_gain
FROM flagged w JOIN trades l
  ON l.asset = w.asset AND epoch_us(l.trade_time) - epoch_us(w.trade_time) BETWEEN 1 AND 86_400_000_000
WHERE w.is_whale AND w.side = 'BUY' AND w.timestamp IS NOT NULL AND l.price IS NOT NULL AND l.timestamp IS NOT NULL
QUALIFY l.price - w.price >= 0.20 AND row_number() OVER (
    PARTITION BY w.trade_time, w.proxy_wallet, w.condition_id, w.transaction_hash
    ORDER BY l.trade_time DESC, l.transaction_hash DESC, l.condition_id DESC, l.proxy_wallet DESC
) = 1
