WITH RECURSIVE minutes AS MATERIALIZED (
    SELECT keyword, timestamp, sentiment::DOUBLE AS sentiment,
           row_number() OVER (PARTITION BY keyword ORDER BY timestamp) AS number
    FROM keyword_history
    WHERE sentiment IS NOT NULL
),
levels AS (
    SELECT *, sentiment AS level FROM minutes WHERE number = 1
    UNION ALL
    SELECT later.*,
           level + (later.sentiment - level)
                 * (1 - pow(0.5, (later.timestamp - levels.timestamp) / 900))
    FROM levels
    JOIN minutes AS later ON later.keyword = levels.keyword AND later.number = levels.number + 1
)
SELECT keyword, timestamp, sentiment, round(level, 9) + 0 AS level FROM levels
