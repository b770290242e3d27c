WITH sentences AS (
    SELECT replace(text, '#', '') AS sentence, rating
    FROM rated_sentences
    WHERE text IS NOT NULL AND rating BETWEEN 0 AND 4
),
cells AS (
    SELECT (cell // 5)::INT AS rating, (cell % 5)::INT AS predicted, count(sentence) AS n
    FROM sentences
    JOIN ${sentence_totals} USING (sentence)
    RIGHT JOIN range(25) AS grid(cell) ON cell = 5 * sentences.rating + total + 2
    GROUP BY cell
)
SELECT rating, predicted, n AS sentences,
       n / nullif(sum(n) OVER (PARTITION BY rating), 0) AS share_of_rating,
       n / nullif(sum(n) OVER (PARTITION BY predicted), 0) AS share_of_predicted
FROM cells
