-- Per token, the least-squares line from hourly net buying to the move in price.
WITH hourly AS (
    SELECT asset, floor(epoch(trade_time) / 3600) AS hour,
           sum(if(side = 'BUY', size, -size)::DECIMAL(20, 6) * price) AS flow,
           last(price ORDER BY trade_time, transaction_hash, condition_id, proxy_wallet) AS close_price
    FROM trades
    WHERE asset IS NOT NULL AND price IS NOT NULL AND size > 0 AND side IN ('BUY', 'SELL') AND timestamp IS NOT NULL
    GROUP BY ALL
),
observed AS (
    SELECT asset, flow, close_price - lag(close_price) OVER (PARTITION BY asset ORDER BY hour) AS change
    FROM hourly
    QUALIFY change IS NOT NULL
)
SELECT asset, count(*) AS observations, regr_slope(change, flow) AS slope, regr_intercept(change, flow) AS intercept,
       if(min(change) < max(change), pow(corr(change, flow), 2), NULL) AS r_squared
FROM observed
GROUP BY asset
HAVING count(*) >= 10 AND min(flow) < max(flow)
