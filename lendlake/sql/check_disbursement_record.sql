-- Disbursed loans without a disbursement record carrying a bank.
SELECT m.loan_id, m.disbursed_at FROM loan_milestones m JOIN loan_terms_and_dates t ON t.loan_id = m.loan_id
WHERE m.disbursed_at IS NOT NULL AND t.disbursement_bank_id IS NULL
