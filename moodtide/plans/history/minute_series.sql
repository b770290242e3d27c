SELECT keyword, strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d %H:%M:%S') AS datetime,
       count::BIGINT AS count, sentiment::DOUBLE AS sentiment, weighted::DOUBLE AS weighted
FROM keyword_history
