WITH hours AS (SELECT * FROM ${history_hours} WHERE sentiment IS NOT NULL),
duels AS (
    SELECT datetime, a.sentiment - b.sentiment AS gap,
           CASE sign(a.points * b.count - b.points * a.count)
                WHEN 1 THEN a.keyword WHEN -1 THEN b.keyword END AS leader
    FROM hours AS a JOIN hours AS b USING (datetime)
    WHERE a.keyword = 'tea' AND b.keyword = 'coffee,espresso,cold brew'
)
SELECT *, coalesce(leader <> lag(leader IGNORE NULLS) OVER (ORDER BY datetime), false)
          AS lead_changed
FROM duels
