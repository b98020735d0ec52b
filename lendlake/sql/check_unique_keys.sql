-- Key values found on more than one cleaned row.
SELECT table_name, key_value, CAST(count(*) AS BIGINT) AS copies FROM (
    SELECT 'clean_loan' AS table_name, loan_id AS key_value FROM clean_loan
    UNION ALL SELECT 'clean_loan_movement', loan_movement_id FROM clean_loan_movement
    UNION ALL SELECT 'clean_disbursement', disbursement_id FROM clean_disbursement
    UNION ALL SELECT 'clean_loanhub_loan', loan_id FROM clean_loanhub_loan
    UNION ALL SELECT 'clean_fund', fund_id FROM clean_fund
    UNION ALL SELECT 'clean_fund_record', fund_record_id FROM clean_fund_record
    UNION ALL SELECT 'clean_insurance', loan_id FROM clean_insurance
    UNION ALL SELECT 'clean_repayment_schedule', schedule_id FROM clean_repayment_schedule
    UNION ALL SELECT 'clean_repayment', repayment_id FROM clean_repayment
    UNION ALL SELECT 'clean_credit_assessment', credit_assessment_id FROM clean_credit_assessment
) WHERE key_value IS NOT NULL
GROUP BY table_name, key_value HAVING count(*) > 1
