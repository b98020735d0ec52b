-- clean_loanhub_loan, restated from its definition.
SELECT * FROM clean_loanhub_loan
