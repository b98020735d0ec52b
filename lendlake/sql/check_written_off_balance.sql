-- Written-off loans with a balance left or no written-off amount.
SELECT t.loan_id, t.outstanding_principal, t.written_off_amount
FROM loan_money_totals t JOIN loan_milestones m ON m.loan_id = t.loan_id
WHERE m.current_status_name = 'written_off'
  AND coalesce(t.outstanding_principal <> 0 OR t.written_off_amount <= 0, false)
