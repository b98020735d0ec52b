-- Milestones earlier than the milestone before them.
SELECT loan_id, requested_at, approved_at, disbursed_at, closed_at FROM loan_milestones
WHERE coalesce(approved_at < requested_at, false)
   OR coalesce(disbursed_at < coalesce(approved_at, requested_at), false)
   OR coalesce(closed_at < coalesce(disbursed_at, approved_at, requested_at), false)
