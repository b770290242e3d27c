SELECT keyword, datetime, count,
       count / nullif(sum(count) OVER (PARTITION BY hour), 0) AS share,
       rank() OVER (PARTITION BY hour ORDER BY count DESC)::INT AS rank
FROM ${history_hours}
