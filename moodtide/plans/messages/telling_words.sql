WITH words AS (
    SELECT keyword, word, count(*) AS messages, sum(billionths) / (1e9 * count(*)) AS sentiment,
           CASE WHEN sum(billionths) > 0 THEN 'positive' ELSE 'negative' END AS side
    FROM (
        SELECT keyword, billionths,
               unnest(list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+'))) AS word
        FROM ${sentiment_messages}
    )
    GROUP BY keyword, word
)
SELECT keyword, side,
       row_number() OVER (PARTITION BY keyword, side ORDER BY abs(sentiment) DESC, word)::INT
           AS rank,
       word, messages, sentiment
FROM words
WHERE messages >= 5 AND sentiment <> 0
QUALIFY rank <= 10
