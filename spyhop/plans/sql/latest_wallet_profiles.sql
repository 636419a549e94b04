-- The name and pseudonym on each wallet's newest trade.
SELECT proxy_wallet, name, pseudonym
FROM trades
QUALIFY row_number() OVER (
    PARTITION BY proxy_wallet ORDER BY trade_time DESC, transaction_hash DESC, condition_id DESC
) = 1
