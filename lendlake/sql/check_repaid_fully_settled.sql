-- Installments of repaid loans with more than one unit remaining.
SELECT f.loan_id, f.installment_no, f.remaining_amount
FROM installment_fact f JOIN loan_milestones m ON m.loan_id = f.loan_id
WHERE m.current_status_name = 'repaid' AND f.remaining_amount > 1
