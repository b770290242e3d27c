-- The sentences of each distinct text in the caller's `texts`, as the lexicon model sees them.
WITH sentences AS (
    SELECT text, unnest(parts) AS sentence, unnest(range(len(parts)))::INT AS position
    FROM (
        SELECT text, regexp_extract_all(replace(text, '#', ''), '[^.!?\s\v][^.!?]*[.!?]*') AS parts
        FROM (SELECT DISTINCT text FROM texts)
    )
)
SELECT text, position, sentence, matrix AS p, list_position(p, list_max(p)) - 1 AS k
FROM sentences
JOIN ${sentence_totals} USING (sentence)
JOIN class_probabilities USING (total)
