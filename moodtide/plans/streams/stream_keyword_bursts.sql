WITH paused AS (
    SELECT *,
           epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY keyword ORDER BY ts) AS pause
    FROM ${sentiment_messages}
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 120000000) OVER (PARTITION BY keyword ORDER BY ts) AS run
    FROM paused
)
SELECT keyword, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS messages,
       avg(sentiment) AS sentiment
FROM numbered
GROUP BY keyword, run
HAVING count(*) >= 5
