-- Every position built in a period.
SELECT proxy_wallet, slug, side, outcome, sum(size::DECIMAL(20, 6) * price)::DOUBLE AS user_position_volume,
       count(*) AS trades, max(trade_time) AS last_trade_time
FROM trades
WHERE size IS NOT NULL AND price IS NOT NULL
  AND trade_time BETWEEN TIMESTAMPTZ '2025-02-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-15 00:00:00+00'
GROUP BY ALL
