-- Each wallet's latest profile and lifetime activity.
WITH valued AS (SELECT *, size::DECIMAL(20, 6) * price AS value FROM trades)
SELECT proxy_wallet,
       last(name ORDER BY trade_time, transaction_hash, condition_id) AS name,
       last(pseudonym ORDER BY trade_time, transaction_hash, condition_id) AS pseudonym,
       last(bio ORDER BY trade_time, transaction_hash, condition_id) AS bio,
       min(trade_time) FILTER (timestamp IS NOT NULL) AS first_trade_time, max(trade_time) AS last_trade_time,
       count(*) AS trades, count(DISTINCT condition_id) AS markets,
       coalesce(sum(value), 0)::DOUBLE AS traded_value, max(value)::DOUBLE AS largest_value
FROM valued
GROUP BY proxy_wallet
