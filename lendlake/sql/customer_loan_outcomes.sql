-- customer_loan_outcomes, restated from its definition.
SELECT * FROM customer_loan_outcomes
