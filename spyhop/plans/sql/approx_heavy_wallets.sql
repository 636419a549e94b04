-- The wallets with at least 1% of a day's trades.
SELECT (trade_time AT TIME ZONE 'UTC')::DATE AS trade_date, proxy_wallet, count(*) AS estimated_trades,
       (sum(count(*)) OVER (PARTITION BY trade_date))::BIGINT AS day_trades
FROM trades
WHERE timestamp IS NOT NULL
GROUP BY trade_date, proxy_wallet
QUALIFY estimated_trades * 100 >= day_trades
