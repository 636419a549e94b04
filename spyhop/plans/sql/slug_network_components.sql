-- Families of markets tied together by shared events.
WITH RECURSIVE listings AS (SELECT DISTINCT slug, event_slug FROM trades WHERE slug IS NOT NULL),
reached AS (
    SELECT slug, slug AS other FROM listings
    UNION
    SELECT reached.slug, b.slug
    FROM reached JOIN listings a ON a.slug = reached.other JOIN listings b ON b.event_slug = a.event_slug
)
SELECT reached.slug, min(other) AS family, count(DISTINCT other) AS family_markets,
       count(DISTINCT event_slug) AS family_events
FROM reached JOIN listings ON listings.slug = other
GROUP BY reached.slug
