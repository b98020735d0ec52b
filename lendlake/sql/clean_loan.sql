-- clean_loan, restated from its definition.
SELECT * FROM clean_loan
