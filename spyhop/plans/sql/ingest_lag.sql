-- The daily delay between a trade and its first fetch.
WITH lags AS (
    SELECT (trade_time AT TIME ZONE 'UTC')::DATE AS trade_date,
           (epoch_us(created_at) - epoch_us(trade_time)) / 1e6 AS lag
    FROM trades WHERE timestamp IS NOT NULL
)
SELECT trade_date, count(*) AS trades, quantile_cont(lag, 0.5) AS median_lag, quantile_cont(lag, 0.99) AS p99_lag,
       max(lag) AS max_lag, count(*) FILTER (lag > 10) AS late_trades
FROM lags
GROUP BY trade_date
