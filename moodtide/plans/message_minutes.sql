-- The history rows that the message log gives.
WITH counted AS ${history_messages}
SELECT * FROM ${bucket_means}
