-- Child key values with no parent row.
WITH customers AS (SELECT customer_id FROM clean_individual UNION SELECT customer_id FROM clean_company),
children AS (
    SELECT 'clean_loan_movement.loan_id -> clean_loan.loan_id' AS relationship, loan_id AS v
    FROM clean_loan_movement WHERE loan_id NOT IN (SELECT loan_id FROM clean_loan WHERE loan_id IS NOT NULL)
    UNION ALL SELECT 'clean_disbursement.loan_id -> clean_loan.loan_id', loan_id
    FROM clean_disbursement WHERE loan_id NOT IN (SELECT loan_id FROM clean_loan WHERE loan_id IS NOT NULL)
    UNION ALL SELECT 'clean_fund.loan_id -> clean_loan.loan_id', loan_id
    FROM clean_fund WHERE loan_id NOT IN (SELECT loan_id FROM clean_loan WHERE loan_id IS NOT NULL)
    UNION ALL SELECT 'clean_repayment_schedule.loan_id -> clean_loan.loan_id', loan_id
    FROM clean_repayment_schedule WHERE loan_id NOT IN (SELECT loan_id FROM clean_loan WHERE loan_id IS NOT NULL)
    UNION ALL SELECT 'clean_repayment.loan_id -> clean_loan.loan_id', loan_id
    FROM clean_repayment WHERE loan_id NOT IN (SELECT loan_id FROM clean_loan WHERE loan_id IS NOT NULL)
    UNION ALL SELECT 'clean_fund_record.fund_id -> clean_fund.fund_id', fund_id
    FROM clean_fund_record WHERE fund_id NOT IN (SELECT fund_id FROM clean_fund WHERE fund_id IS NOT NULL)
    UNION ALL SELECT 'clean_loan.borrower_customer_id -> customer.customer_id', borrower_customer_id
    FROM clean_loan WHERE borrower_customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'clean_fund.lender_customer_id -> customer.customer_id', lender_customer_id
    FROM clean_fund WHERE lender_customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'clean_credit_assessment.customer_id -> customer.customer_id', customer_id
    FROM clean_credit_assessment WHERE customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
)
SELECT relationship, v AS child_value, CAST(count(*) AS BIGINT) AS orphan_rows
FROM children WHERE v IS NOT NULL GROUP BY relationship, v
