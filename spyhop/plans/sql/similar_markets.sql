-- Pairs of markets whose audiences have a Jaccard similarity of at least 0.5.
WITH audiences AS (
    SELECT slug, proxy_wallet, count(*) OVER (PARTITION BY slug) AS wallets
    FROM (SELECT DISTINCT slug, proxy_wallet FROM trades)
    QUALIFY wallets >= 10
)
SELECT a.slug AS slug_a, b.slug AS slug_b, a.wallets AS wallets_a, b.wallets AS wallets_b, count(*) AS shared_wallets,
       count(*) / (a.wallets + b.wallets - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.proxy_wallet = b.proxy_wallet AND a.slug < b.slug
GROUP BY a.slug, b.slug, a.wallets, b.wallets
HAVING jaccard >= 0.5
