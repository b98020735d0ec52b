-- Versions whose start differs from the previous version's end.
SELECT c.customer_key, c.customer_id, c.valid_from, p.valid_to AS previous_valid_to
FROM customer_versions c JOIN customer_versions p
  ON p.customer_id = c.customer_id AND p.sequence_no = c.sequence_no - 1
WHERE c.valid_from <> p.valid_to
