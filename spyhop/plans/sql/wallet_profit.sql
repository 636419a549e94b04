-- Each holding's cash flow plus what is left of it at the last price.
WITH fills AS (
    SELECT *, if(side = 'BUY', size, -size)::DECIMAL(20, 6) AS shares
    FROM trades WHERE asset IS NOT NULL AND price IS NOT NULL AND size > 0 AND side IN ('BUY', 'SELL')
),
prices AS (
    SELECT asset, last(price ORDER BY trade_time, transaction_hash, condition_id, proxy_wallet) AS last_price
    FROM fills GROUP BY asset
)
SELECT proxy_wallet, asset, count(*) AS trades, sum(shares)::DOUBLE AS net_shares,
       sum(-shares * price)::DOUBLE AS net_cash, last_price, sum(shares * (last_price - price))::DOUBLE AS profit
FROM fills JOIN prices USING (asset)
GROUP BY ALL
