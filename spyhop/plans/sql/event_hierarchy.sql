-- Each event's root and depth, and the events and volume beneath it.
WITH RECURSIVE newest AS (
    SELECT id, parent_event, coalesce(volume, 0) AS volume
    FROM market_events
    QUALIFY created_at = max(created_at) OVER (PARTITION BY id)
),
rooted AS (
    SELECT id, volume, [id] AS path
    FROM newest WHERE parent_event IS NULL OR parent_event NOT IN (SELECT id FROM newest)
    UNION ALL
    SELECT child.id, child.volume, list_append(path, child.id) FROM newest child JOIN rooted ON parent_event = rooted.id
),
totals AS (
    SELECT id, count(*) - 1 AS descendants, sum(volume)::DOUBLE AS tree_volume
    FROM (SELECT unnest(path) AS id, volume FROM rooted)
    GROUP BY id
)
SELECT id, path[1] AS root_id, (len(path) - 1)::INTEGER AS depth, descendants, tree_volume, path IS NULL AS in_cycle
FROM newest LEFT JOIN rooted USING (id) LEFT JOIN totals USING (id)
