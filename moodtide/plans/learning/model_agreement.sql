WITH sentences AS (
    SELECT keyword, entry.text AS sentence, entry.index AS published
    FROM ${published_sentences}
    WHERE ts IS NOT NULL AND sentence IS NOT NULL AND published BETWEEN 0 AND 4
),
classes AS (
    SELECT keyword, published, total + 2 AS predicted
    FROM sentences JOIN ${sentence_totals} USING (sentence)
),
chance AS (
    SELECT keyword, sum(a.n * b.n) AS hits
    FROM (SELECT keyword, published AS k, count(*) AS n FROM classes GROUP BY 1, 2) AS a
    JOIN (SELECT keyword, predicted AS k, count(*) AS n FROM classes GROUP BY 1, 2) AS b
         USING (keyword, k)
    GROUP BY keyword
),
observed AS (
    SELECT keyword, count(*) AS sentences, avg((predicted = published)::INT) AS agreement,
           avg(predicted - published) AS mean_shift,
           coalesce(max(hits), 0) / (count(*) * count(*)) AS e
    FROM classes LEFT JOIN chance USING (keyword)
    GROUP BY keyword
)
SELECT * EXCLUDE (e), round((agreement - e) / nullif(1 - e, 0), 9) + 0 AS kappa FROM observed
