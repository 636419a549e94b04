-- Wallets that followed a whale's trades within a minute in at least three markets.
WITH valued AS (SELECT *, size::DECIMAL(20, 6) * price AS value FROM trades),
-- No value lies between a percentile and the value just below it, so either one tells whales apart.
bars AS (
    SELECT slug, list(value ORDER BY value)[(count(*) - 1) * 9 // 10 + 1] AS bar
    FROM valued WHERE value IS NOT NULL GROUP BY slug
),
flagged AS (SELECT *, coalesce(value > bar, false) AS is_whale FROM valued LEFT JOIN bars USING (slug)),
followed AS (
    SELECT w.proxy_wallet AS leader_wallet, f.proxy_wallet AS follower_wallet, w.slug,
           w.trade_time, w.condition_id, w.transaction_hash,
           min(epoch_us(f.trade_time) - epoch_us(w.trade_time)) / 1e6 AS delay
    FROM flagged w JOIN trades f USING (slug, side, outcome)
    WHERE w.is_whale AND f.proxy_wallet != w.proxy_wallet AND w.timestamp IS NOT NULL AND f.timestamp IS NOT NULL
      AND epoch_us(f.trade_time) - epoch_us(w.trade_time) BETWEEN 1 AND 60_000_000
    GROUP BY ALL
)
SELECT leader_wallet, follower_wallet, count(*) AS followed_trades, count(DISTINCT slug) AS markets,
       avg(delay) AS mean_delay_seconds,
       (SELECT count(*) FROM flagged WHERE is_whale AND proxy_wallet = leader_wallet) AS leader_whale_trades
FROM followed
GROUP BY leader_wallet, follower_wallet
HAVING count(DISTINCT slug) >= 3
