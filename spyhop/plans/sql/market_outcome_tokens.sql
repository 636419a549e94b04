-- Each market's outcomes and tokens, paired by position.
WITH lists AS (
    SELECT market_id, created_at, condition_id,
           CASE WHEN try(json_type(outcomes)) = 'ARRAY' THEN
               if(list_has_all(['VARCHAR'], json_type(outcomes, '$[*]')), outcomes ->> '$[*]', NULL)
           END AS labels,
           CASE WHEN try(json_type(clob_token_ids)) = 'ARRAY' THEN
               if(list_has_all(['VARCHAR'], json_type(clob_token_ids, '$[*]')), clob_token_ids ->> '$[*]', NULL)
           END AS tokens
    FROM markets
)
SELECT market_id, created_at, place::INTEGER AS outcome_index, condition_id,
       labels[place + 1] AS outcome, tokens[place + 1] AS token_id
FROM lists, unnest(range(greatest(len(labels), len(tokens)))) places(place)
