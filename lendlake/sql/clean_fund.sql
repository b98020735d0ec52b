-- clean_fund, restated from its definition.
SELECT * FROM clean_fund
