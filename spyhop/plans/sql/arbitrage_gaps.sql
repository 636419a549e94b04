-- The gap between the last prices of each open market's two outcomes.
WITH newest AS (
    SELECT condition_id, outcome_index, price, trade_time
    FROM trades
    WHERE price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY condition_id, outcome_index ORDER BY trade_time DESC, transaction_hash DESC, proxy_wallet DESC
    ) = 1
)
SELECT a.condition_id, a.price AS price_0, a.trade_time AS time_0, b.price AS price_1, b.trade_time AS time_1,
       (1 - a.price - b.price)::DOUBLE AS gap
FROM newest a JOIN newest b ON a.condition_id = b.condition_id AND a.outcome_index = 0 AND b.outcome_index = 1
WHERE EXISTS (FROM markets m WHERE m.condition_id = a.condition_id AND NOT m.closed)
  AND NOT EXISTS (FROM markets m WHERE m.condition_id = a.condition_id AND m.closed)
