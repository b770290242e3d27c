SELECT id::VARCHAR AS key, keyword, text, tags, round(sentiment, 9) + 0 AS sentiment,
       round(weighted, 9) + 0 AS weighted, sentence_count
FROM ${tracked_posts}
