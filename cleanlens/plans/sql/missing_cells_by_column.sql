-- Missing cells per data column of the customer export (null, or NaN in balance).
WITH n AS (SELECT COUNT(*) AS n FROM customer_records), m AS (
  SELECT 'CustomerID' AS "column", COUNT(*) FILTER (WHERE CustomerID IS NULL) AS c FROM customer_records
  UNION ALL
  SELECT 'CustomerIdentifier' AS "column", COUNT(*) FILTER (WHERE CustomerIdentifier IS NULL) AS c FROM customer_records
  UNION ALL
  SELECT 'name' AS "column", COUNT(*) FILTER (WHERE name IS NULL) AS c FROM customer_records
  UNION ALL
  SELECT 'email' AS "column", COUNT(*) FILTER (WHERE email IS NULL) AS c FROM customer_records
  UNION ALL
  SELECT 'phone' AS "column", COUNT(*) FILTER (WHERE phone IS NULL) AS c FROM customer_records
  UNION ALL
  SELECT 'alt_mobile' AS "column", COUNT(*) FILTER (WHERE alt_mobile IS NULL) AS c FROM customer_records
  UNION ALL
  SELECT 'city' AS "column", COUNT(*) FILTER (WHERE city IS NULL) AS c FROM customer_records
  UNION ALL
  SELECT 'age' AS "column", COUNT(*) FILTER (WHERE age IS NULL) AS c FROM customer_records
  UNION ALL
  SELECT 'balance' AS "column", COUNT(*) FILTER (WHERE balance IS NULL OR isnan(balance)) AS c FROM customer_records
  UNION ALL
  SELECT 'orders_count' AS "column", COUNT(*) FILTER (WHERE orders_count IS NULL) AS c FROM customer_records
  UNION ALL
  SELECT 'signup_date' AS "column", COUNT(*) FILTER (WHERE signup_date IS NULL) AS c FROM customer_records
  UNION ALL
  SELECT 'segment' AS "column", COUNT(*) FILTER (WHERE segment IS NULL) AS c FROM customer_records
  UNION ALL
  SELECT 'paid' AS "column", COUNT(*) FILTER (WHERE paid IS NULL) AS c FROM customer_records
  UNION ALL
  SELECT 'notes' AS "column", COUNT(*) FILTER (WHERE notes IS NULL) AS c FROM customer_records
  UNION ALL
  SELECT 'last_modified' AS "column", COUNT(*) FILTER (WHERE last_modified IS NULL) AS c FROM customer_records
)
SELECT "column", CAST(c AS BIGINT) AS missing_count, floor(c * 100.0 / n * 100 + 0.5) / 100 AS missing_percent FROM m, n WHERE c > 0
