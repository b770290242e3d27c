SELECT keyword, datetime, count, sentiment, weighted FROM ${history_hours}
