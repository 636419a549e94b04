-- Trades whose price and that of the newest recent trade on the other outcome do not sum to 1.
WITH quotes AS (SELECT * FROM trades WHERE price IS NOT NULL AND timestamp IS NOT NULL AND outcome_index IN (0, 1))
SELECT t.trade_time, t.proxy_wallet, t.condition_id, t.transaction_hash, t.outcome_index, t.price,
       o.trade_time AS other_time, o.price AS other_price, (1 - t.price - o.price)::DOUBLE AS gap
FROM quotes t JOIN quotes o
  ON o.condition_id = t.condition_id AND o.outcome_index != t.outcome_index
 AND epoch_us(t.trade_time) - epoch_us(o.trade_time) BETWEEN 0 AND 60_000_000
QUALIFY abs(1 - t.price - o.price) > 0.02 AND row_number() OVER (
    PARTITION BY t.trade_time, t.proxy_wallet, t.condition_id, t.transaction_hash
    ORDER BY o.trade_time DESC, o.transaction_hash DESC, o.proxy_wallet DESC
) = 1
