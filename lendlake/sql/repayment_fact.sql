-- repayment_fact, restated from its definition.
SELECT * FROM repayment_fact
