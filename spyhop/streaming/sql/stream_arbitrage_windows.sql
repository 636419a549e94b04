-- Five-minute windows in which both outcomes were bought for less than the payout.
SELECT condition_id, to_timestamp(floor(epoch(trade_time) / 300) * 300) AS window_start,
       min(price) FILTER (outcome_index = 0) AS low_price_0, min(price) FILTER (outcome_index = 1) AS low_price_1,
       (sum(size) FILTER (outcome_index = 0))::DOUBLE AS shares_0,
       (sum(size) FILTER (outcome_index = 1))::DOUBLE AS shares_1,
       (1 - low_price_0 - low_price_1)::DOUBLE AS gap
FROM trades
WHERE side = 'BUY' AND timestamp IS NOT NULL AND size > 0 AND price > 0
GROUP BY condition_id, window_start
HAVING gap > 0
