WITH days AS (
    SELECT keyword, day, timestamp // 86400 AS number,
           sum(count)::BIGINT AS count,
           sum(count * sentiment)::DOUBLE / nullif(sum(count), 0) AS sentiment,
           sum(count * weighted)::DOUBLE / nullif(sum(count), 0) AS weighted
    FROM keyword_history
    GROUP BY 1, 2, 3
)
SELECT today.keyword, today.day, today.count, today.sentiment, today.weighted,
       today.count - before.count AS count_change,
       today.sentiment - before.sentiment AS sentiment_change
FROM days AS today
LEFT JOIN days AS before ON before.keyword = today.keyword AND before.number = today.number - 1
