-- Funded loans whose lender shares do not add up to one within 0.01.
SELECT loan_id, lender_count, fund_ratio_total FROM loan_money_totals
WHERE lender_count > 0 AND abs(fund_ratio_total - 1) > 0.01
