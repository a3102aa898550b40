-- The last customer-export row for each e-mail value, nulls forming one group.
SELECT * FROM customer_records WHERE row_id IN (SELECT MAX(row_id) FROM customer_records GROUP BY email)
