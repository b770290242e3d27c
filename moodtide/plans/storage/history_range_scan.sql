SELECT *, row_number() OVER (ORDER BY timestamp DESC)::INT AS recency
FROM keyword_history
WHERE keyword = 'tea'
  AND timestamp >= epoch(TIMESTAMP '2024-02-24 12:00:00')
  AND timestamp < epoch(TIMESTAMP '2024-02-26 12:00:00')
