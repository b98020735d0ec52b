-- Cleaned loans with a repayment mode outside the accepted values.
SELECT loan_id, repayment_mode FROM clean_loan
WHERE repayment_mode IS NOT NULL AND repayment_mode NOT IN ('installment', 'lump_sum')
