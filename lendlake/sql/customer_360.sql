-- Customer 360: profile, outcomes, behaviour and exposure per current customer.
SELECT * FROM customer_360
