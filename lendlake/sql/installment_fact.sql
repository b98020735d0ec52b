-- installment_fact, restated from its definition.
SELECT * FROM installment_fact
