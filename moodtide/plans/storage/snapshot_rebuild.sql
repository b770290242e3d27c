SELECT keyword, sentiment, weighted, count, timestamp AS as_of
FROM keyword_history
WHERE timestamp = (SELECT max(timestamp) FROM keyword_history)
