WITH judged AS (
    SELECT *, epoch_us(arrived_at) < (timestamp + 120) * 1000000 AS is_timely
    FROM ${history_messages}
),
counted AS (
    SELECT keyword, timestamp, CASE WHEN is_timely THEN key END AS key,
           CASE WHEN is_timely THEN sentiment END AS sentiment,
           CASE WHEN is_timely THEN weighted END AS weighted
    FROM judged
)
SELECT *
FROM ${bucket_means}
JOIN (
    SELECT keyword, timestamp, count(*) FILTER (NOT is_timely) AS late
    FROM judged
    GROUP BY keyword, timestamp
) USING (keyword, timestamp)
