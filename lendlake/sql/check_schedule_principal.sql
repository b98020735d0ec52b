-- Disbursed loans whose scheduled principal differs from the loan amount by more than one unit.
SELECT l.loan_id, l.nominal_loan, t.scheduled_principal_total
FROM clean_loan l JOIN loan_milestones m ON m.loan_id = l.loan_id JOIN loan_money_totals t ON t.loan_id = l.loan_id
WHERE m.disbursed_at IS NOT NULL AND abs(coalesce(t.scheduled_principal_total, 0) - l.nominal_loan) > 1
