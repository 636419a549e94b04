-- A period's positions above 1% of their market's volume, with the wallet's latest profile.
WITH positions AS (
    SELECT proxy_wallet, slug, side, outcome, sum(size::DECIMAL(20, 6) * price) AS volume
    FROM trades
    WHERE size IS NOT NULL AND price IS NOT NULL
      AND trade_time BETWEEN TIMESTAMPTZ '2025-02-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-15 00:00:00+00'
    GROUP BY ALL
),
profiles AS (
    SELECT proxy_wallet,
           last(name ORDER BY trade_time, transaction_hash, condition_id) AS name,
           last(pseudonym ORDER BY trade_time, transaction_hash, condition_id) AS pseudonym
    FROM trades GROUP BY proxy_wallet
)
SELECT proxy_wallet, name, pseudonym, question AS market_name, market_slug, side, outcome,
       volume::DOUBLE AS user_position_volume, volume_num::DOUBLE AS total_market_volume,
       100 * volume::DOUBLE / volume_num::DOUBLE AS position_market_share_percent
FROM positions JOIN profiles USING (proxy_wallet) JOIN markets ON market_slug = slug
WHERE volume_num > 0 AND volume * 100 > volume_num
