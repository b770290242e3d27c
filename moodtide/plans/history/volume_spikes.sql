WITH hours AS ${history_hours},
grid AS (
    SELECT keyword, unnest(range(min(hour), max(hour) + 1)) AS hour FROM hours GROUP BY keyword
),
tested AS (
    SELECT keyword, datetime, count, count(*) OVER w AS earlier,
           sum(n) OVER w AS total, sum(n * n) OVER w AS squares
    FROM (
        SELECT *, coalesce(count, 0)::HUGEINT AS n FROM grid LEFT JOIN hours USING (keyword, hour)
    )
    WINDOW w AS (PARTITION BY keyword ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT keyword, datetime, count, total / 24 AS baseline_mean,
       sqrt(24 * squares - total * total) / 24 AS baseline_sd
FROM tested
WHERE earlier = 24 AND count >= 10 AND 24 * count > total
  AND (24 * count - total) * (24 * count - total) > 9 * (24 * squares - total * total)
