-- Active loans whose as-of snapshot balance differs from the loan total's outstanding principal.
SELECT s.loan_id, s.outstanding_principal AS snapshot_outstanding, t.outstanding_principal AS fact_outstanding
FROM daily_snapshot s JOIN loan_milestones m ON m.loan_id = s.loan_id JOIN loan_money_totals t ON t.loan_id = s.loan_id
WHERE s.snapshot_date = DATE '2026-08-21' AND m.current_status_name = 'disbursed'
  AND abs(s.outstanding_principal - t.outstanding_principal) > 1
