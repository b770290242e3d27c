SELECT keyword, coalesce(configured, 0) AS producers,
       CASE WHEN configured IS NULL THEN 'retired'
            WHEN timestamp IS NULL THEN 'never_seen'
            WHEN (SELECT max(timestamp) FROM keyword_history) - timestamp > 3600 THEN 'silent'
            ELSE 'active' END AS status,
       timestamp AS last_timestamp, sentiment, weighted, count
FROM (SELECT keyword, count(*) AS configured FROM tracks GROUP BY keyword)
FULL JOIN (
    SELECT * FROM keyword_history QUALIFY timestamp = max(timestamp) OVER (PARTITION BY keyword)
) USING (keyword)
