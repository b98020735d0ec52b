with marked as (
  select loan_id, min(created_at) as disbursed_at from loan_movement where movement_id = '5' group by loan_id
), paid as (
  select loan_id, min(created_at) as first_payout_at from disbursement group by loan_id
)
select loan_id, case when disbursed_at is null then 'missing_status' else 'missing_payout' end as issue, disbursed_at, first_payout_at
from marked full join paid using (loan_id)
where not exists (
  select 1 from disbursement d
  where d.loan_id = marked.loan_id and abs(date_diff('microsecond', marked.disbursed_at, d.created_at)) <= 86400000000
)
