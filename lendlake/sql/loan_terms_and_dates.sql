-- loan_terms_and_dates, restated from its definition.
SELECT * FROM loan_terms_and_dates
