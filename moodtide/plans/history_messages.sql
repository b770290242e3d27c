-- The messages that the history takes.
SELECT * FROM ${usable_messages}
WHERE coalesce(sentiment BETWEEN -2 AND 2, true) AND coalesce(weighted BETWEEN -2 AND 2, true)
