-- Customers without exactly one current version.
SELECT customer_id, CAST(sum(CASE WHEN is_current THEN 1 ELSE 0 END) AS BIGINT) AS current_versions
FROM customer_versions GROUP BY customer_id HAVING sum(CASE WHEN is_current THEN 1 ELSE 0 END) <> 1
