SELECT * FROM ${message_minutes}
