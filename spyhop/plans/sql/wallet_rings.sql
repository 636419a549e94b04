-- Groups of wallets that made the same trade at the same instant in at least three markets.
WITH RECURSIVE links AS (
    SELECT a.proxy_wallet, b.proxy_wallet AS other
    FROM trades a JOIN trades b USING (condition_id, asset, side, trade_time)
    WHERE a.proxy_wallet != b.proxy_wallet AND a.timestamp IS NOT NULL AND b.timestamp IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT condition_id) >= 3
),
reached AS (
    SELECT proxy_wallet, other FROM links
    UNION
    SELECT reached.proxy_wallet, links.other FROM reached JOIN links ON links.proxy_wallet = reached.other
)
SELECT proxy_wallet, min(other) AS ring_id, count(*) AS ring_size,
       (SELECT count(*) FROM links WHERE links.proxy_wallet = reached.proxy_wallet) AS links
FROM reached
GROUP BY proxy_wallet
