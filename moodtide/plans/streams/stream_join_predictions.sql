SELECT id, ts, scored_at, text, sentiment, weighted
FROM ${english_originals}
JOIN ${checked_predictions} ON post_id = id
WHERE status = 'ok' AND epoch_us(scored_at) - epoch_us(ts) BETWEEN 0 AND 600000000
