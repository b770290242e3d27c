SELECT keyword, timestamp, count(*) OVER w AS minutes, (sum(count) OVER w)::BIGINT AS count,
       (sum(count * sentiment) OVER w)::DOUBLE / nullif(sum(count) OVER w, 0) AS sentiment,
       (sum(count * weighted) OVER w)::DOUBLE / nullif(sum(count) OVER w, 0) AS weighted
FROM keyword_history
WINDOW w AS (PARTITION BY keyword ORDER BY timestamp RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW)
