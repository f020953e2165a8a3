SELECT source_id, row_no, contract_no, client, account_name, meter_id, product, deal_type, introducer, seller,
       share, unit_price, signed_on, starts_on, ends_on, duration_months, annual_mwh
FROM contracts
