-- Loans whose own status differs from the latest status of their history.
SELECT t.loan_id, l.source_movement_id, t.current_movement_id
FROM loan_terms_and_dates t JOIN clean_loan l ON l.loan_id = t.loan_id
WHERE t.has_status_mismatch
