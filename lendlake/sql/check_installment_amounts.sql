-- Installments whose due amount is not principal plus interest within one unit.
SELECT schedule_id, loan_id, installment_no, due_principal, due_interest, due_amount
FROM clean_repayment_schedule WHERE abs(due_amount - (due_principal + due_interest)) > 1
