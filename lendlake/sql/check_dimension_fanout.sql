-- Joining the loan grain to its four dimensions must keep the row count.
WITH base AS (
    SELECT l.loan_id, b.borrower_customer_key, t.loan_type_id, t.partner_id, t.current_movement_id
    FROM clean_loan l
    LEFT JOIN borrower_version_at_request b ON b.loan_id = l.loan_id
    LEFT JOIN loan_terms_and_dates t ON t.loan_id = l.loan_id
),
loan_types AS (
    SELECT DISTINCT loan_type_id FROM clean_loan WHERE loan_type_id IS NOT NULL UNION SELECT 'UNKNOWN'
),
partners AS (SELECT DISTINCT partner_id FROM clean_loanhub_loan UNION SELECT 'DIRECT' UNION SELECT 'UNKNOWN'),
statuses AS (SELECT movement_id FROM status_vocabulary UNION ALL SELECT 'UNKNOWN'),
counts AS (
    SELECT (SELECT count(*) FROM base) AS fact_rows,
           (SELECT count(*) FROM base b
              JOIN customer_versions c ON c.customer_key = b.borrower_customer_key
              JOIN loan_types lt ON lt.loan_type_id = b.loan_type_id
              JOIN partners p ON p.partner_id = b.partner_id
              JOIN statuses s ON s.movement_id = b.current_movement_id) AS joined_rows
)
SELECT CAST(fact_rows AS BIGINT) AS fact_rows, CAST(joined_rows AS BIGINT) AS joined_rows
FROM counts WHERE fact_rows <> joined_rows
