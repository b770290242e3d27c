-- History rows from the caller's `counted` (keyword, timestamp, key, sentiment, weighted).
-- The means are rounded in whole numbers, with halves away from zero.
SELECT keyword, strftime(make_timestamp(timestamp * 1000000), '%Y%m%d') AS day, timestamp,
       ((sign(s) * ((2 * abs(s) + ns) // (2 * ns)))::INT * 0.001)::DECIMAL(4, 3) AS sentiment,
       ((sign(w) * ((2 * abs(w) + nw) // (2 * nw)))::INT * 0.001)::DECIMAL(4, 3) AS weighted,
       count
FROM (
    SELECT keyword, timestamp, count(key)::INT AS count,
           sum(round(sentiment * 1e9)::BIGINT) AS s, nullif(count(sentiment), 0) * 1000000 AS ns,
           sum(round(weighted * 1e9)::BIGINT) AS w, nullif(count(weighted), 0) * 1000000 AS nw
    FROM counted
    GROUP BY keyword, timestamp
)
