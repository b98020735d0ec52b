-- Daily snapshot: every loan-day on book from the calendar spine.
SELECT snapshot_date, loan_id, status_name, is_closing_day, nominal_loan, outstanding_principal,
       paid_amount_to_date, due_amount_to_date, overdue_amount, days_past_due, days_since_disbursement,
       dpd_bucket, is_delinquent, is_npl_90, is_active
FROM daily_snapshot
