-- First-payment default rate per cohort over observable loans.
SELECT disbursement_cohort, CAST(count(*) AS BIGINT) AS loans_disbursed,
       CAST(sum(CASE WHEN is_observable THEN 1 ELSE 0 END) AS BIGINT) AS loans_with_observable_fpd,
       CAST(sum(CASE WHEN is_fpd THEN 1 ELSE 0 END) AS BIGINT) AS loans_fpd,
       CASE WHEN sum(CASE WHEN is_observable THEN 1 ELSE 0 END) > 0
            THEN sum(CASE WHEN is_fpd THEN 1 ELSE 0 END) * 1.0 / sum(CASE WHEN is_observable THEN 1 ELSE 0 END) END
           AS fpd_rate
FROM disbursed_loan_measures GROUP BY disbursement_cohort
