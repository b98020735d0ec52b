-- clean_repayment_schedule, restated from its definition.
SELECT * FROM clean_repayment_schedule
