-- Movement ids outside the status vocabulary.
SELECT movement_id, CAST(count(*) AS BIGINT) AS movements, CAST(count(DISTINCT loan_id) AS BIGINT) AS loans
FROM clean_loan_movement WHERE movement_id NOT IN (SELECT movement_id FROM status_vocabulary)
GROUP BY movement_id
