WITH streamed AS ${archived_messages},
archive AS (
    SELECT * FROM post_archive ANTI JOIN streamed USING (day, id)
    UNION ALL
    SELECT * FROM streamed
)
SELECT * FROM archive ANTI JOIN deletion_notices ON id = post_id
