-- clean_individual, restated from its definition.
SELECT * FROM clean_individual
