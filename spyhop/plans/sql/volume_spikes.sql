-- Hours in which a market traded more than in the 24 hours before.
WITH hourly AS (
    SELECT slug, to_timestamp(floor(epoch(trade_time) / 3600) * 3600) AS hour_start, count(*) AS trades,
           count(DISTINCT proxy_wallet) AS wallets, sum(size::DECIMAL(20, 6) * price) AS value
    FROM trades WHERE timestamp IS NOT NULL AND size > 0 AND price > 0 GROUP BY ALL
)
SELECT h.slug, h.hour_start, h.trades, h.wallets, h.value::DOUBLE AS traded_value,
       sum(p.trades)::BIGINT AS prior_trades, sum(p.value)::DOUBLE AS prior_value,
       h.value::DOUBLE / sum(p.value)::DOUBLE AS spike_ratio
FROM hourly h JOIN hourly p ON p.slug = h.slug AND epoch(h.hour_start) - epoch(p.hour_start) BETWEEN 3600 AND 86400
GROUP BY h.slug, h.hour_start, h.trades, h.wallets, h.value
HAVING prior_trades >= 10 AND h.value > sum(p.value)
