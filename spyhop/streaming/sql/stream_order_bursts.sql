-- Runs of two or more trades in one position that are at most 30 minutes apart.
WITH paced AS (
    SELECT proxy_wallet, slug, side, outcome, trade_time, size::DECIMAL(20, 6) * price AS value,
           epoch_us(trade_time) - epoch_us(lag(trade_time) OVER history) > 1_800_000_000 AS after_pause
    FROM trades
    WHERE slug IS NOT NULL AND size IS NOT NULL AND price IS NOT NULL AND timestamp IS NOT NULL
    WINDOW history AS (PARTITION BY proxy_wallet, slug, side, outcome ORDER BY trade_time)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
               PARTITION BY proxy_wallet, slug, side, outcome ORDER BY trade_time
           ) AS burst
    FROM paced
)
SELECT proxy_wallet, slug, side, outcome, min(trade_time) AS burst_start, max(trade_time) AS burst_end,
       count(*) AS trades, sum(value)::DOUBLE AS burst_value, max(value)::DOUBLE AS largest_value
FROM numbered
GROUP BY proxy_wallet, slug, side, outcome, burst
HAVING count(*) >= 2
