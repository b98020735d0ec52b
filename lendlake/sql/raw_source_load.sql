-- Rows read per raw source.
SELECT 'loan' AS table_name, CAST(count(*) AS BIGINT) AS rows_read FROM loan
UNION ALL SELECT 'loan_movement', count(*) FROM loan_movement
UNION ALL SELECT 'disbursement', count(*) FROM disbursement
UNION ALL SELECT 'loanhub_loan', count(*) FROM loanhub_loan
UNION ALL SELECT 'fund', count(*) FROM fund
UNION ALL SELECT 'fund_record', count(*) FROM fund_record
UNION ALL SELECT 'insurance', count(*) FROM insurance
UNION ALL SELECT 'individual', count(*) FROM individual
UNION ALL SELECT 'company', count(*) FROM company
UNION ALL SELECT 'repayment_schedule', count(*) FROM repayment_schedule
UNION ALL SELECT 'repayment', count(*) FROM repayment
UNION ALL SELECT 'credit_assessment', count(*) FROM credit_assessment
