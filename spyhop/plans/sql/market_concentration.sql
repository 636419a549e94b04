-- How much of each market's trading its largest wallets account for.
WITH stakes AS (
    SELECT slug, proxy_wallet, sum(size::DECIMAL(20, 6) * price) AS stake
    FROM trades WHERE slug IS NOT NULL AND size > 0 AND price > 0 GROUP BY ALL
),
shares AS (
    SELECT *, stake::DOUBLE / (sum(stake) OVER (PARTITION BY slug))::DOUBLE AS part,
           row_number() OVER (PARTITION BY slug ORDER BY stake DESC, proxy_wallet) AS place
    FROM stakes
)
SELECT slug, count(*) AS wallets, sum(stake)::DOUBLE AS traded_value, first(proxy_wallet ORDER BY place) AS top_wallet,
       max(part) AS top_share, sum(part) FILTER (place <= 10) AS top_ten_share, sum(part * part) AS herfindahl
FROM shares
GROUP BY slug
