WITH texts AS (SELECT * FROM post_archive WHERE keyword IS NOT NULL),
counted AS (
    SELECT keyword, epoch(timestamp::TIMESTAMP)::BIGINT AS timestamp, id AS key, sentiment, weighted
    FROM texts JOIN ${text_scores} USING (text)
)
SELECT * FROM ${bucket_means}
