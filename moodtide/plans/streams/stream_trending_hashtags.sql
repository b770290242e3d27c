WITH counts AS (
    SELECT epoch_us(ts) // 3600000000 AS hour, lower(tag) AS tag, count(DISTINCT id) AS posts
    FROM (SELECT id, ts, unnest(hashtags) AS tag FROM posts)
    WHERE tag IS NOT NULL
    GROUP BY 1, 2
),
compared AS (
    SELECT this.*, coalesce(before.posts, 0) AS previous
    FROM counts AS this
    LEFT JOIN counts AS before ON before.tag = this.tag AND before.hour = this.hour - 1
)
SELECT strftime(make_timestamp(hour * 3600 * 1000000), '%Y%m%d%H') AS datetime,
       row_number() OVER (PARTITION BY hour ORDER BY posts - previous DESC, tag)::INT AS rank,
       tag, posts, previous
FROM compared
WHERE posts > previous
QUALIFY rank <= 10
