-- Members of groups of customer-export rows equal apart from row_id and the two id columns.
WITH k AS (
  SELECT row_id,
    COUNT(*) OVER w AS group_size, MIN(row_id) OVER w AS first_row_id
  FROM customer_records
  WINDOW w AS (PARTITION BY name, email, phone, alt_mobile, city, age, balance, orders_count, signup_date, segment,
    paid, notes, last_modified)
)
SELECT CAST(row_id AS BIGINT) AS row_id, CAST(group_size AS BIGINT) AS group_size, CAST(first_row_id AS BIGINT) AS first_row_id
FROM k WHERE group_size > 1
