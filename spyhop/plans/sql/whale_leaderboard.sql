-- Wallets ranked by the value of their whale trades in a period.
WITH valued AS (SELECT *, size::DECIMAL(20, 6) * price AS value FROM trades),
-- No value lies between a percentile and the value just below it, so either one tells whales apart.
bars AS (
    SELECT slug, list(value ORDER BY value)[(count(*) - 1) * 9 // 10 + 1] AS bar
    FROM valued WHERE value IS NOT NULL GROUP BY slug
),
flagged AS (SELECT *, coalesce(value > bar, false) AS is_whale FROM valued LEFT JOIN bars USING (slug)),
per_slug AS (
    SELECT proxy_wallet, slug, count(*) AS trades, sum(value) AS value
    FROM flagged
    WHERE is_whale AND trade_time BETWEEN TIMESTAMPTZ '2025-02-01 00:00:00+00' AND TIMESTAMPTZ '2025-03-15 00:00:00+00'
    GROUP BY ALL
)
SELECT proxy_wallet, rank() OVER (ORDER BY sum(value) DESC) AS whale_rank, sum(trades)::BIGINT AS whale_trades,
       sum(value)::DOUBLE AS whale_value, count(*) AS markets, first(slug ORDER BY value DESC, slug) AS top_slug
FROM per_slug
GROUP BY proxy_wallet
