WITH texts AS (SELECT text FROM posts)
SELECT id, keyword, phrase FROM posts JOIN ${text_matches} USING (text)
