SELECT source_id, status, bad_fields FROM header_verdicts
