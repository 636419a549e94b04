-- The summed last prices of markets of which only one can come true.
WITH members AS (
    SELECT DISTINCT neg_risk_market_id, condition_id
    FROM markets WHERE neg_risk AND neg_risk_market_id != '' AND condition_id != ''
),
prices AS (
    SELECT condition_id, last(price ORDER BY trade_time, transaction_hash, proxy_wallet) AS price,
           max(trade_time) AS price_time
    FROM trades WHERE outcome_index = 0 AND price IS NOT NULL GROUP BY condition_id
)
SELECT neg_risk_market_id, count(*) AS members, count(price) AS priced_members, sum(price)::DOUBLE AS price_sum,
       min(price_time) AS oldest_price_time, if(count(price) = count(*), 1 - sum(price), NULL)::DOUBLE AS gap
FROM members LEFT JOIN prices USING (condition_id)
GROUP BY neg_risk_market_id
HAVING count(*) >= 2
