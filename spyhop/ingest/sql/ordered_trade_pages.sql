-- Each trade's page and position in a feed ordered by creation time.
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY created_at, trade_time, transaction_hash, condition_id, proxy_wallet) - 1 AS n
    FROM trades
)
SELECT n // 100 * 100 AS page_offset, (n % 100)::INTEGER AS record_pos,
       trade_time, proxy_wallet, condition_id, transaction_hash, created_at
FROM numbered
