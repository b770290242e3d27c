SELECT strftime(make_timestamp(timestamp * 1000000), '%Y-%m-%d %H:%M:%S') AS datetime,
       max(sentiment::DOUBLE) FILTER (keyword = 'tea') AS tea_sentiment,
       max(weighted::DOUBLE) FILTER (keyword = 'tea') AS tea_weighted,
       max(sentiment::DOUBLE) FILTER (keyword = 'coffee,espresso,cold brew') AS coffee_sentiment,
       max(weighted::DOUBLE) FILTER (keyword = 'coffee,espresso,cold brew') AS coffee_weighted
FROM keyword_history
GROUP BY 1
