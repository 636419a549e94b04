-- A period's trades above their market's all-time 90th percentile.
WITH valued AS (SELECT *, size::DECIMAL(20, 6) * price AS value FROM trades),
ranked AS (
    SELECT slug, list(value ORDER BY value) AS sorted, 0.9 * (count(*) - 1) AS rank
    FROM valued WHERE value IS NOT NULL GROUP BY slug
),
thresholds AS (
    SELECT slug, sorted[floor(rank)::BIGINT + 1] AS low, sorted[ceil(rank)::BIGINT + 1] AS high,
           low + (high - low) * (rank % 1)::DECIMAL(2, 1) AS threshold
    FROM ranked
)
SELECT trade_time, proxy_wallet, side, value::DOUBLE AS trade_value, threshold::DOUBLE AS market_whale_threshold,
       question AS market_name, market_slug
FROM valued JOIN thresholds USING (slug) JOIN markets ON market_slug = slug
WHERE value > threshold
  AND trade_time BETWEEN TIMESTAMPTZ '2025-02-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-15 00:00:00+00'
ORDER BY trade_time DESC
