WITH hours AS ${history_hours},
grid AS (
    SELECT keyword, unnest(range(min(hour), max(hour) + 1)) AS hour FROM hours GROUP BY keyword
)
SELECT keyword, strftime(make_timestamp(hour * 3600 * 1000000), '%Y%m%d%H') AS datetime,
       coalesce(count, 0) AS count,
       last_value(sentiment IGNORE NULLS) OVER w AS sentiment,
       (hour - max(CASE WHEN sentiment IS NOT NULL THEN hour END) OVER w)::INT AS age_hours
FROM grid LEFT JOIN hours USING (keyword, hour)
WINDOW w AS (PARTITION BY keyword ORDER BY hour)
