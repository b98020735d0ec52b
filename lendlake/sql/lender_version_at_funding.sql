-- lender_version_at_funding, restated from its definition.
SELECT * FROM lender_version_at_funding
