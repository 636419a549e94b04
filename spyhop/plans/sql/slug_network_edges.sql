-- Moves of wallets from one market to the next.
WITH steps AS (
    SELECT proxy_wallet, lag(slug) OVER history AS from_slug, slug AS to_slug,
           lag(event_slug) OVER history = event_slug AS same_event
    FROM trades
    WHERE slug IS NOT NULL AND timestamp IS NOT NULL
    WINDOW history AS (PARTITION BY proxy_wallet ORDER BY trade_time, transaction_hash, condition_id)
)
SELECT from_slug, to_slug, count(*) AS moves, count(DISTINCT proxy_wallet) AS wallets,
       count(*) FILTER (same_event) AS same_event_moves
FROM steps
WHERE from_slug != to_slug
GROUP BY ALL
