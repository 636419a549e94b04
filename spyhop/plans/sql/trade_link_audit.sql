-- Per condition, the trades with a missing price or a broken link.
WITH listed AS (
    SELECT condition_id,
           CASE WHEN try(json_type(clob_token_ids)) = 'ARRAY' THEN
               if(list_has_all(['VARCHAR'], json_type(clob_token_ids, '$[*]')), clob_token_ids ->> '$[*]', NULL)
           END AS tokens
    FROM markets
),
checked AS (
    SELECT condition_id, size IS NULL OR price IS NULL AS is_unpriced,
           (SELECT count(*) FROM markets WHERE market_slug = t.slug) AS slug_rows,
           EXISTS (FROM market_events e WHERE e.slug = t.event_slug) AS has_event,
           EXISTS (FROM listed l WHERE l.condition_id = t.condition_id AND list_contains(tokens, t.asset)) AS has_token,
           EXISTS (FROM markets m WHERE m.condition_id = t.condition_id) AS condition_known
    FROM trades t
)
SELECT condition_id, count(*) AS trades, count(*) FILTER (is_unpriced) AS unpriced,
       count(*) FILTER (slug_rows = 0) AS slug_unknown, count(*) FILTER (slug_rows > 1) AS slug_repeated,
       count(*) FILTER (NOT has_event) AS event_unknown, count(*) FILTER (NOT has_token) AS token_unknown,
       condition_known
FROM checked
GROUP BY ALL
