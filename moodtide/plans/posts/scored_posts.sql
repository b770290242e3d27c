SELECT id, keyword, ts, tags, round(sentiment, 9) + 0 AS sentiment,
       round(weighted, 9) + 0 AS weighted, classes
FROM ${tracked_posts}
