-- The clamped lexicon total of each distinct `sentence` in the caller's `sentences`.
SELECT sentence, greatest(-2, least(2, coalesce(sum(weight), 0)))::INT AS total
FROM (
    SELECT sentence,
           unnest([''] || regexp_extract_all(lower(sentence), '[\p{L}\p{N}_]+')) AS word
    FROM (SELECT DISTINCT sentence FROM sentences)
)
LEFT JOIN lexicon USING (word)
GROUP BY sentence
