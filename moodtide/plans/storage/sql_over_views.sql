SELECT keyword, day, coalesce(total, 0)::BIGINT AS counted, coalesce(texts, 0) AS archived,
       keyword IN (SELECT keyword FROM keyword_current) AS in_current
FROM (SELECT keyword, day, sum(count) AS total FROM keyword_history GROUP BY keyword, day)
FULL JOIN (SELECT keyword, day, count(*) AS texts FROM post_archive GROUP BY keyword, day)
     USING (keyword, day)
WHERE keyword IS NOT NULL
