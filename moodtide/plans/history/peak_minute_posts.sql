SELECT peak.keyword, peak.day, peak.timestamp, count, sentiment, id, text
FROM (
    SELECT * FROM keyword_history
    QUALIFY row_number() OVER (PARTITION BY keyword, day ORDER BY count DESC, timestamp) = 1
) AS peak
LEFT JOIN post_archive AS post
       ON post.keyword = peak.keyword
      AND post.timestamp = strftime(make_timestamp(peak.timestamp * 1000000), '%Y-%m-%d %H:%M:%S')
