-- The positions above 1% of their market's volume once all trades have arrived.
WITH positions AS (
    SELECT proxy_wallet, slug, side, outcome, sum(size::DECIMAL(20, 6) * price) AS volume,
           count(*) AS trades, max(trade_time) AS last_trade_time
    FROM trades WHERE size IS NOT NULL AND price IS NOT NULL GROUP BY ALL
)
SELECT proxy_wallet, market_id, created_at AS market_created_at, side, outcome, market_slug,
       volume::DOUBLE AS user_position_volume,
       100 * volume::DOUBLE / volume_num::DOUBLE AS position_market_share_percent, trades, last_trade_time
FROM positions JOIN markets ON market_slug = slug
WHERE volume_num > 0 AND volume * 100 > volume_num
