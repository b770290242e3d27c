-- The messages with a time and a keyword.
SELECT * FROM ${decoded_messages} WHERE ts IS NOT NULL AND keyword IS NOT NULL
