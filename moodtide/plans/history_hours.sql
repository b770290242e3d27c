-- The stored history per keyword and hour; `hour` counts hours since the epoch.
SELECT keyword, timestamp // 3600 AS hour,
       strftime(make_timestamp(timestamp * 1000000), '%Y%m%d%H') AS datetime,
       sum(count * (sentiment * 1000)::BIGINT) AS points,
       sum(count)::BIGINT AS count,
       sum(count * sentiment)::DOUBLE / nullif(sum(count), 0) AS sentiment,
       sum(count * weighted)::DOUBLE / nullif(sum(count), 0) AS weighted
FROM keyword_history
GROUP BY 1, 2, 3
