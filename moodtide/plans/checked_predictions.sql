-- Every prediction with its status and, if that is 'ok', its classes and scores.
SELECT post_id, scored_at, status,
       array_to_string([list_position(p, list_max(p)) - 1 FOR p IN usable], ',') AS classes,
       round(list_avg([list_max(p) * (list_position(p, list_max(p)) - 3) FOR p IN usable]), 9)
           AS sentiment,
       round(list_avg([2 * (p[5] - p[1]) + p[4] - p[2] FOR p IN usable]), 9) AS weighted
FROM (
    SELECT *,
           CASE WHEN matrices IS NULL THEN 'failed'
                WHEN len(matrices) = 0 THEN 'no_sentences'
                WHEN len(matrices) = len([
                    p FOR p IN matrices
                    IF len(p) = 5 AND len([x FOR x IN p IF x BETWEEN 0 AND 1]) = 5
                ]) THEN 'ok'
                ELSE 'malformed' END AS status,
           CASE WHEN status = 'ok' THEN matrices END AS usable
    FROM post_predictions
)
