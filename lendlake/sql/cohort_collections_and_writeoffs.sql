-- Collections and write-offs per disbursement cohort.
SELECT disbursement_cohort, CAST(count(*) AS BIGINT) AS loans_disbursed,
       CAST(sum(nominal_loan) AS DECIMAL(28,6)) AS disbursed_amount,
       CAST(sum(due_amount_to_date) AS DECIMAL(28,6)) AS due_amount_to_date,
       CAST(sum(paid_on_due_to_date) AS DECIMAL(28,6)) AS paid_on_due_to_date,
       CASE WHEN sum(due_amount_to_date) > 0
            THEN CAST(sum(paid_on_due_to_date) AS DOUBLE) / CAST(sum(due_amount_to_date) AS DOUBLE) END AS collection_rate,
       CAST(sum(paid_amount_total) AS DECIMAL(28,6)) AS total_collected,
       sum(paid_principal_total) AS principal_collected, sum(paid_interest_total) AS interest_collected,
       sum(written_off_amount) AS written_off_amount,
       CASE WHEN sum(nominal_loan) > 0 THEN sum(written_off_amount) / CAST(sum(nominal_loan) AS DOUBLE) END
           AS write_off_rate_by_amount,
       sum(CASE WHEN current_status_name = 'written_off' THEN 1 ELSE 0 END) * 1.0 / count(*) AS write_off_rate_by_count
FROM disbursed_loan_measures GROUP BY disbursement_cohort
