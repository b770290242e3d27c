WITH batch AS ${archived_messages}
SELECT *, 'kept' AS change FROM post_archive ANTI JOIN batch USING (day, id)
UNION ALL
SELECT *, 'replaced' FROM batch SEMI JOIN post_archive USING (day, id)
UNION ALL
SELECT *, 'inserted' FROM batch ANTI JOIN post_archive USING (day, id)
