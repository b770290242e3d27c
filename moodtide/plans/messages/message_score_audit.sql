WITH checked AS (
    SELECT *,
           CASE WHEN len(sentences) = len([
               s FOR s IN sentences
               IF s.index BETWEEN 0 AND 4 AND len(s.matrix) = 5
                  AND len([p FOR p IN s.matrix IF p BETWEEN 0 AND 1]) = 5
           ]) THEN sentences END AS sound
    FROM ${decoded_messages}
    WHERE len(sentences) > 0 AND NOT isnan(sentiment) AND NOT isnan(weighted)
),
expected AS (
    SELECT *,
           round(list_avg([s.matrix[s.index + 1] * (s.index - 2) FOR s IN sound]), 9) + 0
               AS expected_sentiment,
           round(list_avg([
               2 * (s.matrix[5] - s.matrix[1]) + s.matrix[4] - s.matrix[2] FOR s IN sound
           ]), 9) + 0 AS expected_weighted
    FROM checked
)
SELECT shard, shard_offset,
       CASE WHEN sound IS NULL THEN 'bad_sentence' ELSE 'wrong_score' END AS problem,
       sentiment, weighted, expected_sentiment, expected_weighted
FROM expected
WHERE sound IS NULL
   OR abs(sentiment - expected_sentiment) > 1e-6 OR abs(weighted - expected_weighted) > 1e-6
