SELECT * EXCLUDE (contract_no) FROM notes
