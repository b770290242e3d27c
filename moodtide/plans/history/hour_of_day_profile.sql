WITH hours AS (
    SELECT keyword, timestamp // 3600 % 24 AS hour,
           sum(count)::BIGINT AS count,
           sum(count * sentiment)::DOUBLE / nullif(sum(count), 0) AS sentiment,
           sum(count * weighted)::DOUBLE / nullif(sum(count), 0) AS weighted
    FROM keyword_history
    GROUP BY 1, 2
)
SELECT keyword, hour::INT AS hour, coalesce(count, 0) AS count,
       coalesce(count, 0) / nullif(total, 0) AS share, sentiment, weighted
FROM (SELECT keyword, sum(count) AS total, unnest(range(24)) AS hour FROM hours GROUP BY keyword)
LEFT JOIN hours USING (keyword, hour)
