-- clean_insurance, restated from its definition.
SELECT * FROM clean_insurance
