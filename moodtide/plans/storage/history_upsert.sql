WITH batch AS ${message_minutes}
SELECT *, 'kept' AS change FROM keyword_history ANTI JOIN batch USING (keyword, timestamp)
UNION ALL
SELECT *, 'replaced' FROM batch SEMI JOIN keyword_history USING (keyword, timestamp)
UNION ALL
SELECT *, 'inserted' FROM batch ANTI JOIN keyword_history USING (keyword, timestamp)
