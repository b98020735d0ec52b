-- clean_company, restated from its definition.
SELECT * FROM clean_company
