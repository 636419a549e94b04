-- A closing price for every day of each token's trading life.
WITH closes AS (
    SELECT asset, (trade_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS day_trades,
           last(price ORDER BY trade_time, transaction_hash, condition_id, proxy_wallet) AS close_price
    FROM trades WHERE asset IS NOT NULL AND price IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT asset, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS price_date
    FROM closes GROUP BY asset
)
SELECT calendar.asset, price_date, if(day = price_date, day_trades, 0) AS trades, close_price,
       (price_date - day)::INTEGER AS stale_days,
       (close_price - lag(close_price) OVER (PARTITION BY calendar.asset ORDER BY price_date))::DOUBLE AS price_change
FROM calendar ASOF JOIN closes ON calendar.asset = closes.asset AND price_date >= day
