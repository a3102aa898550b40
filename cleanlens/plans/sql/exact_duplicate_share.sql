-- Rows of the customer export in groups of equal non-id values (times cut to the day, missing values equal).
WITH g AS (
  SELECT COUNT(*) AS cnt FROM customer_records
  GROUP BY name, email, phone, alt_mobile, city, age, CASE WHEN isnan(balance) THEN NULL ELSE balance END,
    orders_count, signup_date, segment, notes, CAST(last_modified AS DATE)
), t AS (SELECT COALESCE(SUM(cnt) FILTER (WHERE cnt > 1), 0) AS dup, (SELECT COUNT(*) FROM customer_records) AS n FROM g)
SELECT CAST(dup AS BIGINT) AS duplicate_rows_count,
  CASE WHEN n = 0 THEN 0.0 ELSE floor(dup * 100.0 / n * 100 + 0.5) / 100 END AS duplicate_rows_percent,
  'name, email, phone, alt_mobile, city, age, balance, orders_count, signup_date, segment, notes, last_modified' AS subset_used
FROM t
