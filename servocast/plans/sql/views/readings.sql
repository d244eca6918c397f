SELECT * FROM typed_records WHERE ts IS NOT NULL AND tag_name <> ''
