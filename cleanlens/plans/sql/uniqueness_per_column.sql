-- Distinct present values per data column of the customer export.
WITH n AS (SELECT COUNT(*) AS n FROM customer_records), u AS (
  SELECT 'CustomerID' AS "column", COUNT(CustomerID) AS nn, COUNT(DISTINCT CustomerID) AS d FROM customer_records
  UNION ALL
  SELECT 'CustomerIdentifier' AS "column", COUNT(CustomerIdentifier) AS nn, COUNT(DISTINCT CustomerIdentifier) AS d FROM customer_records
  UNION ALL
  SELECT 'name' AS "column", COUNT(name) AS nn, COUNT(DISTINCT name) AS d FROM customer_records
  UNION ALL
  SELECT 'email' AS "column", COUNT(email) AS nn, COUNT(DISTINCT email) AS d FROM customer_records
  UNION ALL
  SELECT 'phone' AS "column", COUNT(phone) AS nn, COUNT(DISTINCT phone) AS d FROM customer_records
  UNION ALL
  SELECT 'alt_mobile' AS "column", COUNT(alt_mobile) AS nn, COUNT(DISTINCT alt_mobile) AS d FROM customer_records
  UNION ALL
  SELECT 'city' AS "column", COUNT(city) AS nn, COUNT(DISTINCT city) AS d FROM customer_records
  UNION ALL
  SELECT 'age' AS "column", COUNT(age) AS nn, COUNT(DISTINCT age) AS d FROM customer_records
  UNION ALL
  SELECT 'balance' AS "column", COUNT(CASE WHEN isnan(balance) THEN NULL ELSE balance END) AS nn, COUNT(DISTINCT CASE WHEN isnan(balance) THEN NULL ELSE balance END) AS d FROM customer_records
  UNION ALL
  SELECT 'orders_count' AS "column", COUNT(orders_count) AS nn, COUNT(DISTINCT orders_count) AS d FROM customer_records
  UNION ALL
  SELECT 'signup_date' AS "column", COUNT(signup_date) AS nn, COUNT(DISTINCT signup_date) AS d FROM customer_records
  UNION ALL
  SELECT 'segment' AS "column", COUNT(segment) AS nn, COUNT(DISTINCT segment) AS d FROM customer_records
  UNION ALL
  SELECT 'paid' AS "column", COUNT(paid) AS nn, COUNT(DISTINCT paid) AS d FROM customer_records
  UNION ALL
  SELECT 'notes' AS "column", COUNT(notes) AS nn, COUNT(DISTINCT notes) AS d FROM customer_records
  UNION ALL
  SELECT 'last_modified' AS "column", COUNT(last_modified) AS nn, COUNT(DISTINCT last_modified) AS d FROM customer_records
)
SELECT "column", CAST(nn AS BIGINT) AS non_null_count, CAST(d AS BIGINT) AS distinct_count,
  floor(d * 100.0 / GREATEST(n, 1) * 100 + 0.5) / 100 AS uniqueness_percent,
  (d = nn AND floor(d * 100.0 / GREATEST(n, 1) * 100 + 0.5) / 100 >= 95) AS is_candidate_key FROM u, n
