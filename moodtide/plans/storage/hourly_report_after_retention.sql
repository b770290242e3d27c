WITH first_load AS (
    SELECT keyword, timestamp // 3600 AS hour, sum(count)::BIGINT AS count_before
    FROM keyword_history
    WHERE timestamp % 420 <> 0
    GROUP BY 1, 2
)
SELECT keyword, datetime, count, sentiment, weighted,
       CASE WHEN max(hour // 24) OVER () - hour // 24 < 2 THEN 'minute' ELSE 'hour' END AS grain,
       count_before
FROM ${history_hours} LEFT JOIN first_load USING (keyword, hour)
