WITH minutes AS ${message_minutes}
SELECT keyword, sentiment, weighted, count
FROM minutes
WHERE timestamp = (SELECT max(timestamp) FROM minutes)
UNION ALL
SELECT * FROM keyword_current WHERE NOT EXISTS (SELECT 1 FROM minutes)
