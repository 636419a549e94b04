-- Each wallet's wins against those that its prices predicted.
WITH settled AS (
    SELECT condition_id, asset,
           last(price ORDER BY trade_time, transaction_hash, condition_id, proxy_wallet) AS final_price
    FROM trades
    WHERE asset IS NOT NULL AND price IS NOT NULL AND condition_id IN (SELECT condition_id FROM markets WHERE closed)
    GROUP BY ALL
    HAVING final_price >= 0.95 OR final_price <= 0.05
),
bets AS (
    SELECT proxy_wallet, condition_id, asset, final_price >= 0.95 AS won,
           sum(size::DECIMAL(20, 6) * price)::DOUBLE / sum(size)::DOUBLE AS p
    FROM trades JOIN settled USING (condition_id, asset)
    WHERE side = 'BUY' AND size > 0 AND price > 0 AND price < 1
    GROUP BY ALL
)
SELECT proxy_wallet, count(*) AS bets, count(*) FILTER (won) AS wins, sum(p) AS expected_wins,
       wins / expected_wins AS win_ratio, sqrt(sum(p * (1 - p))) AS wins_stddev
FROM bets
GROUP BY proxy_wallet
