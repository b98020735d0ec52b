-- Payment transfers that are not positive.
SELECT repayment_id, loan_id, paid_at, paid_amount FROM clean_repayment WHERE paid_amount <= 0
