-- When each position first exceeded 1% of its market's volume.
WITH running AS (
    SELECT proxy_wallet, slug, side, outcome, trade_time, size::DECIMAL(20, 6) * price AS value,
           sum(value) OVER so_far AS volume, count(*) OVER so_far AS trades,
           sum(value) OVER (PARTITION BY proxy_wallet, slug, side, outcome) AS final_volume
    FROM trades
    WHERE size IS NOT NULL AND price IS NOT NULL AND timestamp IS NOT NULL
    WINDOW so_far AS (PARTITION BY proxy_wallet, slug, side, outcome ORDER BY trade_time)
)
SELECT proxy_wallet, market_id, created_at AS market_created_at, side, outcome, market_slug, trade_time AS crossed_at,
       volume::DOUBLE AS volume_at_crossing, trades AS trades_at_crossing, final_volume::DOUBLE AS final_volume
FROM running JOIN markets ON market_slug = slug
WHERE volume_num > 0 AND volume * 100 > volume_num
QUALIFY row_number() OVER (PARTITION BY proxy_wallet, market_id, created_at, side, outcome ORDER BY trade_time) = 1
