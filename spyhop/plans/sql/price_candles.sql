-- Hourly candles per outcome token.
SELECT asset, to_timestamp(floor(epoch(trade_time) / 3600) * 3600) AS hour_start,
       first(price ORDER BY trade_time, transaction_hash, condition_id, proxy_wallet) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY trade_time, transaction_hash, condition_id, proxy_wallet) AS close_price,
       count(*) AS trades, sum(size)::DOUBLE AS shares, sum(size::DECIMAL(20, 6) * price)::DOUBLE AS traded_value,
       traded_value / shares AS mean_price
FROM trades
WHERE asset IS NOT NULL AND price IS NOT NULL AND timestamp IS NOT NULL AND size > 0
GROUP BY asset, hour_start
