-- Loans whose transferred and allocated money differ by more than one unit.
WITH sent AS (SELECT loan_id, sum(paid_amount) AS transferred FROM clean_repayment GROUP BY loan_id),
     got AS (SELECT loan_id, sum(allocated_amount) AS allocated FROM repayment_fact GROUP BY loan_id)
SELECT coalesce(s.loan_id, g.loan_id) AS loan_id, CAST(s.transferred AS DECIMAL(28,6)) AS transferred,
       CAST(g.allocated AS DECIMAL(28,6)) AS allocated
FROM sent s FULL JOIN got g ON g.loan_id = s.loan_id
WHERE abs(coalesce(s.transferred, 0) - coalesce(g.allocated, 0)) > 1
