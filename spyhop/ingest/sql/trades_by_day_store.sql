-- Daily totals for a period.
SELECT (trade_time AT TIME ZONE 'UTC')::DATE AS trade_date, count(*) AS trades,
       count(*) FILTER (size IS NOT NULL AND price IS NOT NULL) AS priced_trades,
       coalesce(sum(size::DECIMAL(20, 6) * price), 0)::DOUBLE AS traded_value,
       count(DISTINCT proxy_wallet) AS wallets, count(DISTINCT slug) AS markets
FROM trades
WHERE trade_time BETWEEN TIMESTAMPTZ '2025-02-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-15 00:00:00+00'
GROUP BY trade_date
