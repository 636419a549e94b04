-- Each purchase above its market's trailing threshold, copied at the next trade and held until the result.
WITH valued AS (
    SELECT *, size::DECIMAL(20, 6) * price AS value, (trade_time AT TIME ZONE 'UTC')::DATE AS day
    FROM trades WHERE size IS NOT NULL AND price IS NOT NULL AND timestamp IS NOT NULL
),
histories AS (
    SELECT d.slug, d.day, list(value ORDER BY value) AS sorted, 0.9 * (count(*) - 1) AS rank
    FROM (SELECT DISTINCT slug, day FROM valued) d
    JOIN valued h ON h.slug = d.slug AND h.day BETWEEN d.day - 7 AND d.day - 1
    GROUP BY ALL
),
thresholds AS (
    SELECT slug, day, sorted[floor(rank)::BIGINT + 1] AS low, sorted[ceil(rank)::BIGINT + 1] AS high,
           low + (high - low) * (rank % 1)::DECIMAL(2, 1) AS threshold
    FROM histories
),
results AS (
    SELECT * FROM market_results
    QUALIFY row_number() OVER (PARTITION BY condition_id ORDER BY resolved_at DESC, result_id DESC) = 1
)
SELECT s.trade_time, s.proxy_wallet, s.condition_id, s.transaction_hash, s.asset, s.price AS whale_price,
       e.trade_time AS entry_time, e.price AS entry_price,
       CASE WHEN e.price IS NULL THEN 'unfilled' WHEN r.result_id IS NULL THEN 'open'
            WHEN r.winning_asset IS NULL THEN 'void' WHEN r.winning_asset = s.asset THEN 'won' ELSE 'lost' END AS status,
       CASE status WHEN 'won' THEN 1 / e.price::DOUBLE - 1 WHEN 'lost' THEN -1 WHEN 'void' THEN 0 END AS profit
FROM valued s
JOIN thresholds t ON t.slug = s.slug AND t.day = s.day AND s.value > t.threshold AND s.side = 'BUY' AND s.asset IS NOT NULL
LEFT JOIN results r ON r.condition_id = s.condition_id
LEFT JOIN (SELECT * FROM trades WHERE timestamp IS NOT NULL AND price > 0 AND price < 1) e
    ON e.condition_id = s.condition_id AND e.asset = s.asset AND e.trade_time > greatest(s.trade_time, s.created_at)
    AND e.trade_time < coalesce(r.resolved_at, 'infinity')
QUALIFY row_number() OVER (
    PARTITION BY s.trade_time, s.proxy_wallet, s.condition_id, s.transaction_hash
    ORDER BY e.trade_time, e.transaction_hash, e.proxy_wallet
) = 1
