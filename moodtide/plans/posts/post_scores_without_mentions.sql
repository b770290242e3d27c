WITH kept AS (
    SELECT id, text, regexp_replace(text, '@[a-zA-Z0-9_]*', '', 'g') AS stripped
    FROM ${english_originals}
),
texts AS (SELECT unnest([text, stripped]) AS text FROM kept),
scores AS (
    SELECT text, round(sentiment, 9) + 0 AS sentiment, round(weighted, 9) + 0 AS weighted
    FROM ${text_scores}
)
SELECT id, plain.sentiment, plain.weighted,
       bare.sentiment AS stripped_sentiment, bare.weighted AS stripped_weighted
FROM kept
LEFT JOIN scores AS plain ON plain.text = kept.text
LEFT JOIN scores AS bare ON bare.text = kept.stripped
