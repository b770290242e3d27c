SELECT * FROM post_archive WHERE id NOT IN (SELECT post_id FROM deletion_notices)
