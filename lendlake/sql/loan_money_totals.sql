-- loan_money_totals, restated from its definition.
SELECT * FROM loan_money_totals
