-- clean_fund_record, restated from its definition.
SELECT * FROM clean_fund_record
