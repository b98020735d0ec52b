-- Allocations on the overflow row.
SELECT repayment_allocation_key, loan_id, allocated_amount FROM repayment_fact WHERE is_overpayment
