-- Each wallet's runs of trades under one name and pseudonym.
WITH marked AS (
    SELECT proxy_wallet, name, pseudonym, trade_time, row_number() OVER history AS place,
           place = 1 OR name IS DISTINCT FROM lag(name) OVER history
               OR pseudonym IS DISTINCT FROM lag(pseudonym) OVER history AS starts
    FROM trades
    WHERE timestamp IS NOT NULL
    WINDOW history AS (PARTITION BY proxy_wallet ORDER BY trade_time, transaction_hash, condition_id)
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY proxy_wallet ORDER BY place) AS period_no FROM marked
)
SELECT proxy_wallet, period_no, name, pseudonym, min(trade_time) AS valid_from,
       lead(min(trade_time)) OVER (PARTITION BY proxy_wallet ORDER BY period_no) AS valid_to, count(*) AS trades
FROM numbered
GROUP BY proxy_wallet, period_no, name, pseudonym
