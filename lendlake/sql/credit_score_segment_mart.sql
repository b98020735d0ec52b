-- Credit score and risk per customer segment, one block per segment type.
SELECT 'entity_type' AS segment_type, entity_type AS segment_value, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(credit_score) AS BIGINT) AS customers_scored, avg(CAST(credit_score AS DOUBLE)) AS avg_credit_score,
       CAST(sum(CASE WHEN loans_disbursed_count > 0 THEN 1 ELSE 0 END) AS BIGINT) AS borrowers_with_disbursement,
       sum(current_outstanding_principal) AS current_outstanding_principal,
       avg(CASE WHEN ever_npl_90 THEN 1.0 ELSE 0.0 END) AS share_ever_npl_90
FROM customer_360 GROUP BY 1, 2
UNION ALL
SELECT 'customer_role', customer_role, count(*), count(credit_score), avg(CAST(credit_score AS DOUBLE)),
       sum(CASE WHEN loans_disbursed_count > 0 THEN 1 ELSE 0 END), sum(current_outstanding_principal),
       avg(CASE WHEN ever_npl_90 THEN 1.0 ELSE 0.0 END)
FROM customer_360 GROUP BY 1, 2
UNION ALL
SELECT 'origination_channel', coalesce(origination_channel, 'no_loan'), count(*), count(credit_score),
       avg(CAST(credit_score AS DOUBLE)), sum(CASE WHEN loans_disbursed_count > 0 THEN 1 ELSE 0 END),
       sum(current_outstanding_principal), avg(CASE WHEN ever_npl_90 THEN 1.0 ELSE 0.0 END)
FROM customer_360 GROUP BY 1, 2
UNION ALL
SELECT 'province', coalesce(province_id, 'unknown'), count(*), count(credit_score), avg(CAST(credit_score AS DOUBLE)),
       sum(CASE WHEN loans_disbursed_count > 0 THEN 1 ELSE 0 END), sum(current_outstanding_principal),
       avg(CASE WHEN ever_npl_90 THEN 1.0 ELSE 0.0 END)
FROM customer_360 GROUP BY 1, 2
