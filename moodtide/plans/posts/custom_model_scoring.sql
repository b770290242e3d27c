WITH kept AS ${english_originals},
sentences AS (
    SELECT text,
           unnest(regexp_extract_all(replace(text, '#', ''), '[^.!?\s\v][^.!?]*[.!?]*')) AS sentence
    FROM (SELECT DISTINCT text FROM kept)
),
votes AS (
    SELECT sentence, count(*) - 1 AS tokens, 5 + count(weight) AS total,
           [1 + count(*) FILTER (weight = -2), 1 + count(*) FILTER (weight = -1),
            1 + count(*) FILTER (weight = 0), 1 + count(*) FILTER (weight = 1),
            1 + count(*) FILTER (weight = 2)] AS v
    FROM (
        SELECT sentence,
               unnest([''] || regexp_extract_all(lower(sentence), '[\p{L}\p{N}_]+')) AS word
        FROM (SELECT DISTINCT sentence FROM sentences)
    )
    LEFT JOIN lexicon USING (word)
    GROUP BY sentence
),
scores AS (
    SELECT text, max(tokens) <= 60 AS is_ok,
           avg(list_max(v) / total * (list_position(v, list_max(v)) - 3)) AS sentiment,
           avg((2 * (v[5] - v[1]) + v[4] - v[2]) / total) AS weighted
    FROM sentences JOIN votes USING (sentence)
    GROUP BY text
)
SELECT id,
       CASE WHEN is_ok THEN 'ok' WHEN NOT is_ok THEN 'failed' ELSE 'no_sentences' END AS status,
       CASE WHEN is_ok THEN round(sentiment, 9) + 0 END AS sentiment,
       CASE WHEN is_ok THEN round(weighted, 9) + 0 END AS weighted
FROM kept LEFT JOIN scores USING (text)
