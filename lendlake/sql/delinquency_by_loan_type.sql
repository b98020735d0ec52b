-- Delinquency at a coarser grain, straight from the snapshot rows.
SELECT snapshot_date, loan_type_id,
       CAST(count(*) AS BIGINT) AS loans_on_book,
       CAST(sum(CASE WHEN is_active THEN 1 ELSE 0 END) AS BIGINT) AS loans_active,
       sum(CASE WHEN is_active THEN outstanding_principal ELSE 0.0 END) AS outstanding_principal,
       sum(CASE WHEN is_active THEN CAST(overdue_amount AS DOUBLE) ELSE 0.0 END) AS overdue_amount,
       CAST(sum(CASE WHEN is_active AND days_past_due > 0 THEN 1 ELSE 0 END) AS BIGINT) AS loans_delinquent,
       CAST(sum(CASE WHEN is_active AND days_past_due > 30 THEN 1 ELSE 0 END) AS BIGINT) AS loans_par30,
       CAST(sum(CASE WHEN is_active AND days_past_due > 90 THEN 1 ELSE 0 END) AS BIGINT) AS loans_npl_90,
       sum(CASE WHEN is_active AND days_past_due > 0 THEN outstanding_principal ELSE 0.0 END) AS outstanding_delinquent,
       sum(CASE WHEN is_active AND days_past_due > 30 THEN outstanding_principal ELSE 0.0 END) AS outstanding_par30,
       sum(CASE WHEN is_active AND days_past_due > 90 THEN outstanding_principal ELSE 0.0 END) AS outstanding_npl_90,
       CASE WHEN sum(CASE WHEN is_active THEN 1 ELSE 0 END) > 0
            THEN sum(CASE WHEN is_active AND days_past_due > 0 THEN 1 ELSE 0 END) * 1.0
                 / sum(CASE WHEN is_active THEN 1 ELSE 0 END) END AS delinquency_rate_by_count,
       CASE WHEN sum(CASE WHEN is_active THEN outstanding_principal ELSE 0.0 END) > 0
            THEN sum(CASE WHEN is_active AND days_past_due > 0 THEN outstanding_principal ELSE 0.0 END)
                 / sum(CASE WHEN is_active THEN outstanding_principal ELSE 0.0 END) END AS delinquency_rate_by_amount,
       CASE WHEN sum(CASE WHEN is_active THEN outstanding_principal ELSE 0.0 END) > 0
            THEN sum(CASE WHEN is_active AND days_past_due > 30 THEN outstanding_principal ELSE 0.0 END)
                 / sum(CASE WHEN is_active THEN outstanding_principal ELSE 0.0 END) END AS par30_rate,
       CASE WHEN sum(CASE WHEN is_active THEN outstanding_principal ELSE 0.0 END) > 0
            THEN sum(CASE WHEN is_active AND days_past_due > 90 THEN outstanding_principal ELSE 0.0 END)
                 / sum(CASE WHEN is_active THEN outstanding_principal ELSE 0.0 END) END AS npl90_rate,
       CASE WHEN sum(CASE WHEN is_active THEN outstanding_principal ELSE 0.0 END) > 0
            THEN 1 - sum(CASE WHEN is_active AND days_past_due > 90 THEN outstanding_principal ELSE 0.0 END)
                 / sum(CASE WHEN is_active THEN outstanding_principal ELSE 0.0 END) END AS tkb90
FROM daily_snapshot
GROUP BY snapshot_date, loan_type_id
