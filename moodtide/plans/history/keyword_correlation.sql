WITH hours AS (
    SELECT keyword, hour, points / count AS mean FROM ${history_hours} WHERE sentiment IS NOT NULL
)
SELECT other.keyword, count(*) AS hours,
       CASE WHEN count(DISTINCT other.mean) > 1 AND count(DISTINCT base.mean) > 1
            THEN corr(other.mean, base.mean) END AS correlation
FROM hours AS other JOIN hours AS base USING (hour)
WHERE base.keyword = 'tea' AND other.keyword <> 'tea'
GROUP BY other.keyword
HAVING count(*) >= 3
