-- first_payment_default, restated from its definition.
SELECT * FROM first_payment_default
