SELECT datetime,
       max(sentiment) FILTER (keyword = 'tea') AS tea_sentiment,
       max(weighted) FILTER (keyword = 'tea') AS tea_weighted,
       max(sentiment) FILTER (keyword = 'coffee,espresso,cold brew') AS coffee_sentiment,
       max(weighted) FILTER (keyword = 'coffee,espresso,cold brew') AS coffee_weighted
FROM ${history_hours}
GROUP BY datetime
