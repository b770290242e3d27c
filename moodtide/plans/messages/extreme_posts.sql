WITH firsts AS (
    SELECT *, CASE WHEN sentiment > 0 THEN 'positive' ELSE 'negative' END AS side
    FROM ${sentiment_messages}
    WHERE key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY keyword, key ORDER BY arrived_at, shard, shard_offset
    ) = 1
)
SELECT keyword, day, side,
       row_number() OVER (PARTITION BY keyword, day, side ORDER BY abs(sentiment) DESC, key)::INT
           AS rank,
       key, sentiment, text
FROM firsts
WHERE sentiment <> 0
QUALIFY rank <= 5
