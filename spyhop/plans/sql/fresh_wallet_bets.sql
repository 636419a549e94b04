-- Wallets with whale purchases within a day of their first trade.
WITH valued AS (SELECT *, size::DECIMAL(20, 6) * price AS value FROM trades),
-- No value lies between a percentile and the value just below it, so either one tells whales apart.
bars AS (
    SELECT slug, list(value ORDER BY value)[(count(*) - 1) * 9 // 10 + 1] AS bar
    FROM valued WHERE value IS NOT NULL GROUP BY slug
),
flagged AS (SELECT *, coalesce(value > bar, false) AS is_whale FROM valued LEFT JOIN bars USING (slug)),
aged AS (
    SELECT *, min(trade_time) OVER (PARTITION BY proxy_wallet) AS first_trade_time,
           epoch_us(trade_time) - epoch_us(first_trade_time) <= 86_400_000_000 AS is_early,
           is_early AND is_whale AND side = 'BUY' AS is_bet
    FROM flagged WHERE timestamp IS NOT NULL
)
SELECT proxy_wallet, first_trade_time, count(*) FILTER (is_bet) AS early_bets,
       (sum(value) FILTER (is_bet))::DOUBLE AS early_value, count(DISTINCT slug) FILTER (is_bet) AS early_markets,
       count(*) FILTER (NOT is_early) AS later_trades
FROM aged
GROUP BY ALL
HAVING early_bets > 0
