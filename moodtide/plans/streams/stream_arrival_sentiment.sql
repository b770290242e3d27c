WITH counted AS (
    SELECT * REPLACE ((epoch_us(arrived_at) // 60000000 + 1) * 60 AS timestamp)
    FROM ${decoded_messages}
    WHERE keyword IS NOT NULL
      AND coalesce(sentiment BETWEEN -2 AND 2, true) AND coalesce(weighted BETWEEN -2 AND 2, true)
)
SELECT * FROM ${bucket_means}
