-- Accumulating loan fact.
SELECT * FROM loan_fact
