-- Cohort performance by cohort, loan type, partner, channel, grade and repayment mode.
SELECT disbursement_cohort, loan_type_id, partner_id, origination_channel, grade, repayment_mode,
       CAST(count(*) AS BIGINT) AS loans_disbursed,
       CAST(sum(CASE WHEN is_mature THEN 1 ELSE 0 END) AS BIGINT) AS loans_mature_90d,
       CAST(sum(CASE WHEN is_observable THEN 1 ELSE 0 END) AS BIGINT) AS loans_with_observable_fpd,
       CAST(sum(CASE WHEN is_fpd THEN 1 ELSE 0 END) AS BIGINT) AS loans_fpd,
       avg(CAST(credit_score_at_request AS DOUBLE)) AS avg_credit_score_at_origination,
       CAST(sum(nominal_loan) AS DECIMAL(28,6)) AS disbursed_amount,
       avg(CAST(nominal_loan AS DOUBLE)) AS avg_ticket_size, avg(CAST(tenor_months AS DOUBLE)) AS avg_tenor_months,
       CAST(sum(CASE WHEN current_status_name = 'repaid' THEN 1 ELSE 0 END) AS BIGINT) AS loans_repaid,
       CAST(sum(CASE WHEN current_status_name = 'written_off' THEN 1 ELSE 0 END) AS BIGINT) AS loans_written_off,
       CAST(sum(CASE WHEN current_status_name = 'disbursed' THEN 1 ELSE 0 END) AS BIGINT) AS loans_active,
       sum(written_off_amount) AS written_off_amount, sum(outstanding_principal) AS outstanding_principal,
       sum(paid_principal_total) AS principal_collected, sum(paid_interest_total) AS interest_collected,
       CAST(sum(paid_amount_total) AS DECIMAL(28,6)) AS total_collected,
       CAST(sum(due_amount_to_date) AS DECIMAL(28,6)) AS due_amount_to_date,
       CASE WHEN sum(due_amount_to_date) > 0
            THEN CAST(sum(paid_on_due_to_date) AS DOUBLE) / CAST(sum(due_amount_to_date) AS DOUBLE) END AS collection_rate,
       CASE WHEN sum(nominal_loan) > 0 THEN sum(written_off_amount) / CAST(sum(nominal_loan) AS DOUBLE) END
           AS write_off_rate_by_amount,
       sum(CASE WHEN current_status_name = 'written_off' THEN 1 ELSE 0 END) * 1.0 / count(*) AS write_off_rate_by_count,
       avg(CAST(max_dpd AS DOUBLE)) AS avg_max_dpd,
       CASE WHEN sum(CASE WHEN is_mature THEN 1 ELSE 0 END) > 0
            THEN sum(CASE WHEN is_mature THEN coalesce(hit_1dpd, 0) ELSE 0 END) * 1.0
                 / sum(CASE WHEN is_mature THEN 1 ELSE 0 END) END AS share_1dpd_within_90d,
       CASE WHEN sum(CASE WHEN is_mature THEN 1 ELSE 0 END) > 0
            THEN sum(CASE WHEN is_mature THEN coalesce(hit_30dpd, 0) ELSE 0 END) * 1.0
                 / sum(CASE WHEN is_mature THEN 1 ELSE 0 END) END AS share_30dpd_within_90d,
       CASE WHEN sum(CASE WHEN is_observable THEN 1 ELSE 0 END) > 0
            THEN sum(CASE WHEN is_fpd THEN 1 ELSE 0 END) * 1.0 / sum(CASE WHEN is_observable THEN 1 ELSE 0 END) END
           AS fpd_rate,
       avg(CAST(days_request_to_disbursement AS DOUBLE)) AS avg_days_request_to_disbursement,
       avg(approval_haircut_pct) AS avg_approval_haircut_pct, avg(CAST(lender_count AS DOUBLE)) AS avg_lender_count,
       avg(CASE WHEN has_insurance THEN 1.0 ELSE 0.0 END) AS insured_share,
       DATE '2026-08-21' AS as_of_date
FROM disbursed_loan_measures
GROUP BY disbursement_cohort, loan_type_id, partner_id, origination_channel, grade, repayment_mode
