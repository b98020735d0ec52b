-- customer_dpd_and_ontime, restated from its definition.
SELECT * FROM customer_dpd_and_ontime
