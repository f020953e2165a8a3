SELECT field, raw_text, label_key, row_count FROM spellings WHERE raw_text IS NOT NULL
