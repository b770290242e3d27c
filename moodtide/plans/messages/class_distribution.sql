SELECT keyword, day, count(*) AS messages,
       sum(len([k FOR k IN classes IF k = 0]))::BIGINT AS very_negative,
       sum(len([k FOR k IN classes IF k = 1]))::BIGINT AS negative,
       sum(len([k FOR k IN classes IF k = 2]))::BIGINT AS neutral,
       sum(len([k FOR k IN classes IF k = 3]))::BIGINT AS positive,
       sum(len([k FOR k IN classes IF k = 4]))::BIGINT AS very_positive,
       count(*) FILTER (list_has_any(classes, [0, 1]) AND list_has_any(classes, [3, 4])) AS mixed
FROM (
    SELECT keyword, day, coalesce([entry.index FOR entry IN sentences], []) AS classes
    FROM ${usable_messages}
)
GROUP BY keyword, day
