-- Each English original with every track that it matches, its tags and its scores.
WITH texts AS ${english_originals}
SELECT *,
       coalesce(list_aggregate(
           coalesce(hashtags,
                    regexp_extract_all(text, '(?:^|[^\p{L}\p{N}_])#([\p{L}\p{N}_]+)', 1)),
           'string_agg', ','
       ), '') AS tags
FROM texts
JOIN ${text_matches} USING (text)
JOIN ${text_scores} USING (text)
