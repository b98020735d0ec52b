-- clean_repayment, restated from its definition.
SELECT * FROM clean_repayment
