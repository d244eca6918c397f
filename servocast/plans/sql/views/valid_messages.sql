SELECT * FROM message_objects WHERE ts IS NOT NULL
