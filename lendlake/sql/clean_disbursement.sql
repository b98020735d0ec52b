-- clean_disbursement, restated from its definition.
SELECT * FROM clean_disbursement
