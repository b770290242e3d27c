WITH aged AS (
    SELECT *, max(timestamp // 86400) OVER () - timestamp // 86400 AS age FROM keyword_history
)
SELECT keyword, timestamp, 'minute' AS grain, count::BIGINT AS count,
       sentiment::DOUBLE AS sentiment, weighted::DOUBLE AS weighted
FROM aged
WHERE age < 2
UNION ALL
SELECT keyword, timestamp // 3600 * 3600, 'hour',
       sum(count)::BIGINT AS count,
       sum(count * sentiment)::DOUBLE / nullif(sum(count), 0) AS sentiment,
       sum(count * weighted)::DOUBLE / nullif(sum(count), 0) AS weighted
FROM aged
WHERE age >= 2
GROUP BY 1, 2
