-- customer_first_channel, restated from its definition.
SELECT * FROM customer_first_channel
