-- Origination averages per cohort.
SELECT disbursement_cohort,
       avg(CAST(credit_score_at_request AS DOUBLE)) AS avg_credit_score_at_origination,
       avg(CAST(nominal_loan AS DOUBLE)) AS avg_ticket_size, avg(CAST(tenor_months AS DOUBLE)) AS avg_tenor_months,
       avg(CAST(days_request_to_disbursement AS DOUBLE)) AS avg_days_request_to_disbursement,
       avg(approval_haircut_pct) AS avg_approval_haircut_pct, avg(CAST(lender_count AS DOUBLE)) AS avg_lender_count,
       avg(CASE WHEN has_insurance THEN 1.0 ELSE 0.0 END) AS insured_share
FROM disbursed_loan_measures GROUP BY disbursement_cohort
