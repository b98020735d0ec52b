-- Delinquency mart by day, loan type, partner and grade.
SELECT snapshot_date, loan_type_id, partner_id, grade, loans_on_book, loans_active, outstanding_principal,
       overdue_amount, loans_delinquent, loans_par30, loans_npl_90, outstanding_delinquent, outstanding_par30,
       outstanding_npl_90, outstanding_current, outstanding_dpd_1_30, outstanding_dpd_31_60, outstanding_dpd_61_90,
       outstanding_dpd_90_plus, loans_written_off_today, loans_repaid_today, delinquency_rate_by_count,
       delinquency_rate_by_amount, par30_rate, npl90_rate, tkb90, year_month_no, is_month_end, is_latest
FROM delinquency_mart
