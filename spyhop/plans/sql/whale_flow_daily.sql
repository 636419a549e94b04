-- Daily net buying by whales and by everyone else.
WITH valued AS (SELECT *, size::DECIMAL(20, 6) * price AS value FROM trades),
-- No value lies between a percentile and the value just below it, so either one tells whales apart.
bars AS (
    SELECT slug, list(value ORDER BY value)[(count(*) - 1) * 9 // 10 + 1] AS bar
    FROM valued WHERE value IS NOT NULL GROUP BY slug
),
flagged AS (SELECT *, coalesce(value > bar, false) AS is_whale FROM valued LEFT JOIN bars USING (slug)),
daily AS (
    SELECT slug, outcome, (trade_time AT TIME ZONE 'UTC')::DATE AS trade_date,
           sum(if(is_whale AND side = 'BUY', value, 0)) AS bought,
           sum(if(is_whale AND side = 'SELL', value, 0)) AS sold,
           sum(if(is_whale, 0, if(side = 'BUY', value, -value))) AS crowd
    FROM flagged
    WHERE value IS NOT NULL AND slug IS NOT NULL AND timestamp IS NOT NULL AND side IN ('BUY', 'SELL')
    GROUP BY ALL
)
SELECT slug, outcome, trade_date, bought::DOUBLE AS whale_bought, sold::DOUBLE AS whale_sold,
       (bought - sold)::DOUBLE AS whale_net, crowd::DOUBLE AS crowd_net,
       (sum(bought - sold) OVER (PARTITION BY slug, outcome ORDER BY trade_date))::DOUBLE AS whale_net_to_date
FROM daily
