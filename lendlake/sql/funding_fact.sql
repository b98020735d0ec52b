-- Funding fact: commitments with settlement, loan activity and exposure.
SELECT * FROM funding_fact
