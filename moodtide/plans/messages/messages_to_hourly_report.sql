SELECT keyword, strftime(make_timestamp(timestamp * 1000000), '%Y%m%d%H') AS datetime,
       sum(count)::BIGINT AS count,
       sum(count * sentiment)::DOUBLE / nullif(sum(count), 0) AS sentiment,
       sum(count * weighted)::DOUBLE / nullif(sum(count), 0) AS weighted
FROM ${message_minutes}
GROUP BY 1, 2
