-- Each market's 90th percentile of trade value.
SELECT slug, count(*) AS trades, quantile_cont((size::DECIMAL(20, 6) * price)::DOUBLE, 0.9) AS market_whale_threshold
FROM trades
WHERE size IS NOT NULL AND price IS NOT NULL AND slug IS NOT NULL
GROUP BY slug
