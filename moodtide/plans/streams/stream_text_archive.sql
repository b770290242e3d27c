SELECT * FROM ${archived_messages}
