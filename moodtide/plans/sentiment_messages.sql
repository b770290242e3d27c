-- The usable messages with a sentiment in range, also given in billionths.
SELECT *, round(sentiment * 1e9)::BIGINT AS billionths
FROM ${usable_messages}
WHERE sentiment BETWEEN -2 AND 2
