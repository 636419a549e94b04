-- The whale positions that each share threshold would report.
WITH positions AS (
    SELECT proxy_wallet, slug, side, outcome, sum(size::DECIMAL(20, 6) * price) AS volume
    FROM trades
    WHERE size IS NOT NULL AND price IS NOT NULL
      AND trade_time BETWEEN TIMESTAMPTZ '2025-02-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-15 00:00:00+00'
    GROUP BY ALL
),
pairs AS (SELECT * FROM positions JOIN markets ON market_slug = slug WHERE volume_num > 0)
SELECT min_share_percent, count(slug) AS positions, count(DISTINCT proxy_wallet) AS wallets,
       count(DISTINCT slug) AS markets, coalesce(sum(volume), 0)::DOUBLE AS position_volume
FROM (VALUES (1), (2), (5), (10), (25), (50)) shares(min_share_percent)
LEFT JOIN pairs ON volume * 100 > volume_num * min_share_percent
GROUP BY ALL
