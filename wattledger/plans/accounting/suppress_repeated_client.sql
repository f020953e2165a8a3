SELECT source_id, row_no, client, shown_client FROM contracts
