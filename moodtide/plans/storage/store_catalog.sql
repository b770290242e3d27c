WITH listing AS (
    SELECT 'keyword_history' AS table_name, column_name, column_type,
           column_name IN ('keyword', 'day', 'timestamp') AS is_key,
           (SELECT count(*) FROM keyword_history) AS table_rows
    FROM (DESCRIBE keyword_history)
    UNION ALL
    SELECT 'keyword_current', column_name, column_type, column_name = 'keyword',
           (SELECT count(*) FROM keyword_current)
    FROM (DESCRIBE keyword_current)
    UNION ALL
    SELECT 'post_archive', column_name, column_type, column_name IN ('day', 'id'),
           (SELECT count(*) FROM post_archive)
    FROM (DESCRIBE post_archive)
)
SELECT table_name, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(column_type) END AS data_type,
       is_key, table_rows
FROM listing
