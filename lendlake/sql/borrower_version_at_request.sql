-- borrower_version_at_request, restated from its definition.
SELECT * FROM borrower_version_at_request
