-- lender_commitments_exposure, restated from its definition.
SELECT * FROM lender_commitments_exposure
