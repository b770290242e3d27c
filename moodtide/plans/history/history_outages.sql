SELECT lag(timestamp) OVER w + 60 AS first_missing, timestamp - 60 AS last_missing,
       (timestamp - lag(timestamp) OVER w) // 60 - 1 AS minutes,
       lag(total) OVER w AS count_before, total AS count_after
FROM (SELECT timestamp, sum(count)::BIGINT AS total FROM keyword_history GROUP BY timestamp)
WINDOW w AS (ORDER BY timestamp)
QUALIFY minutes >= 10
