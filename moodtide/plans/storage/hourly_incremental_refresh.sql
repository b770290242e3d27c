SELECT keyword, strftime(make_timestamp(timestamp * 1000000), '%Y%m%d%H') AS datetime,
       sum(count)::BIGINT AS count,
       sum(count * sentiment)::DOUBLE / nullif(sum(count), 0) AS sentiment,
       sum(count * weighted)::DOUBLE / nullif(sum(count), 0) AS weighted,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'kept' END AS change
FROM (SELECT *, timestamp > epoch(TIMESTAMP '2024-02-27 19:30:00') AS is_new FROM keyword_history)
GROUP BY 1, 2
