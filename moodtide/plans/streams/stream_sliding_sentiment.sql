WITH counted AS (
    SELECT keyword, (epoch_us(ts) // 300000000 + unnest([1, 2, 3])) * 300 AS timestamp,
           key, sentiment, weighted
    FROM ${history_messages}
)
SELECT keyword, timestamp AS window_end, count::BIGINT AS count, sentiment, weighted
FROM ${bucket_means}
