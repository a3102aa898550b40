-- Share of present data cells of the customer export.
WITH t AS (SELECT COUNT(*) AS n, (
  COUNT(*) FILTER (WHERE CustomerID IS NULL)
  +
  COUNT(*) FILTER (WHERE CustomerIdentifier IS NULL)
  +
  COUNT(*) FILTER (WHERE name IS NULL)
  +
  COUNT(*) FILTER (WHERE email IS NULL)
  +
  COUNT(*) FILTER (WHERE phone IS NULL)
  +
  COUNT(*) FILTER (WHERE alt_mobile IS NULL)
  +
  COUNT(*) FILTER (WHERE city IS NULL)
  +
  COUNT(*) FILTER (WHERE age IS NULL)
  +
  COUNT(*) FILTER (WHERE balance IS NULL OR isnan(balance))
  +
  COUNT(*) FILTER (WHERE orders_count IS NULL)
  +
  COUNT(*) FILTER (WHERE signup_date IS NULL)
  +
  COUNT(*) FILTER (WHERE segment IS NULL)
  +
  COUNT(*) FILTER (WHERE paid IS NULL)
  +
  COUNT(*) FILTER (WHERE notes IS NULL)
  +
  COUNT(*) FILTER (WHERE last_modified IS NULL)
) AS miss FROM customer_records)
SELECT CAST(n AS BIGINT) AS total_rows, 15 AS total_columns, CAST(miss AS BIGINT) AS missing_cells,
  CASE WHEN n = 0 THEN 100.0 ELSE floor((100 - miss * 100.0 / (n * 15)) * 100 + 0.5) / 100 END AS overall_missing_score FROM t
