-- Customer versions with their validity ranges and the score in force.
SELECT * FROM customer_versions
