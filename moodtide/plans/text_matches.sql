-- Each distinct text of the caller's `texts` with the tracks that it matches.
WITH phrases AS (
    SELECT keyword, position, phrase,
           list_distinct(regexp_extract_all(lower(phrase), '[\p{L}\p{N}_]+')) AS tokens
    FROM (SELECT DISTINCT keyword FROM tracks),
         unnest(string_split(keyword, ',')) WITH ORDINALITY AS parts(phrase, position)
),
words AS (
    SELECT DISTINCT text, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS token
    FROM texts
),
hits AS (
    SELECT text, keyword, position, phrase
    FROM words JOIN (SELECT *, unnest(tokens) AS token FROM phrases) USING (token)
    GROUP BY text, keyword, position, phrase
    HAVING count(*) = max(len(tokens))
)
SELECT text, keyword, trim(arg_min(phrase, position), ' ') AS phrase
FROM hits
GROUP BY text, keyword
