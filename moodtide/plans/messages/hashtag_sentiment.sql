SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, tag)::INT AS rank,
       tag, count(*) AS messages, avg(sentiment) AS sentiment
FROM (
    SELECT keyword, sentiment, unnest(list_distinct([lower(tag) FOR tag IN tags])) AS tag
    FROM ${sentiment_messages}
)
GROUP BY keyword, tag
QUALIFY rank <= 10
