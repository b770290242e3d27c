WITH replay AS (SELECT keyword, timestamp, count::BIGINT AS replayed FROM ${message_minutes})
SELECT keyword, timestamp, count::BIGINT AS stored, replayed,
       CASE WHEN count IS NULL THEN 'not_stored'
            WHEN replayed IS NULL THEN 'not_in_log'
            WHEN count < replayed THEN 'lost'
            WHEN count > replayed THEN 'recounted'
            ELSE 'equal' END AS status
FROM keyword_history FULL JOIN replay USING (keyword, timestamp)
WHERE timestamp BETWEEN (SELECT min(timestamp) FROM replay)
                    AND (SELECT max(timestamp) FROM keyword_history)
