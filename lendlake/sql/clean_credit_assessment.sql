-- clean_credit_assessment, restated from its definition.
SELECT * FROM clean_credit_assessment
