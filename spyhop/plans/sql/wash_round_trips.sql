-- Purchases sold again in full, as the wallet's very next fill, within ten minutes.
WITH fills AS (
    SELECT *, row_number() OVER (
               PARTITION BY proxy_wallet, asset ORDER BY trade_time, transaction_hash, condition_id
           ) AS place
    FROM trades
    WHERE asset IS NOT NULL AND price IS NOT NULL AND size > 0 AND side IN ('BUY', 'SELL') AND timestamp IS NOT NULL
)
SELECT b.trade_time, b.proxy_wallet, b.condition_id, b.transaction_hash, b.asset, b.size, b.price AS buy_price,
       s.transaction_hash AS sell_hash, s.price AS sell_price,
       (epoch_us(s.trade_time) - epoch_us(b.trade_time)) // 1_000_000 AS held_seconds,
       (b.size::DECIMAL(20, 6) * (s.price - b.price))::DOUBLE AS profit
FROM fills b JOIN fills s ON s.proxy_wallet = b.proxy_wallet AND s.asset = b.asset AND s.place = b.place + 1
WHERE b.side = 'BUY' AND s.side = 'SELL' AND s.size = b.size
  AND epoch_us(s.trade_time) - epoch_us(b.trade_time) <= 600_000_000
