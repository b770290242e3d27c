SELECT *
FROM ${message_minutes}
LEFT JOIN (
    SELECT keyword, timestamp, count(key)::INT AS count_at_stop
    FROM ${history_messages}
    WHERE arrived_at < TIMESTAMPTZ '2024-02-29 00:00:30+00'
    GROUP BY keyword, timestamp
) USING (keyword, timestamp)
