-- The unrounded scores of each distinct text in the caller's `texts` that has a sentence.
SELECT text, count(*)::INT AS sentence_count, string_agg(k, ',' ORDER BY position) AS classes,
       avg(p[k + 1] * (k - 2)) AS sentiment, avg(2 * (p[5] - p[1]) + p[4] - p[2]) AS weighted
FROM ${text_sentences}
GROUP BY text
