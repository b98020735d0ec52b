-- clean_loan_movement, restated from its definition.
SELECT * FROM clean_loan_movement
