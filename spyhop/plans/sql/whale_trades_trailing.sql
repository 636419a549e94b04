-- Trades above the 90th percentile of their market's previous seven days.
WITH valued AS (
    SELECT *, size::DECIMAL(20, 6) * price AS value, (trade_time AT TIME ZONE 'UTC')::DATE AS day
    FROM trades WHERE size IS NOT NULL AND price IS NOT NULL AND timestamp IS NOT NULL
),
histories AS (
    SELECT d.slug, d.day, list(value ORDER BY value) AS sorted, count(*) AS n, 0.9 * (count(*) - 1) AS rank
    FROM (SELECT DISTINCT slug, day FROM valued) d
    JOIN valued h ON h.slug = d.slug AND h.day BETWEEN d.day - 7 AND d.day - 1
    GROUP BY ALL
),
thresholds AS (
    SELECT slug, day, n, sorted[floor(rank)::BIGINT + 1] AS low, sorted[ceil(rank)::BIGINT + 1] AS high,
           low + (high - low) * (rank % 1)::DECIMAL(2, 1) AS threshold
    FROM histories
)
SELECT trade_time, proxy_wallet, condition_id, transaction_hash, slug, value::DOUBLE AS trade_value,
       threshold::DOUBLE AS trailing_threshold, n AS history_trades
FROM valued JOIN thresholds USING (slug, day)
WHERE value > threshold
