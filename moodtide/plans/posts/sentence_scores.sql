WITH texts AS ${english_originals}
SELECT id, position, sentence AS text, k AS index,
       p[1] AS p0, p[2] AS p1, p[3] AS p2, p[4] AS p3, p[5] AS p4
FROM texts JOIN ${text_sentences} USING (text)
