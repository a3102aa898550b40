-- Row count change from the first customer export to the later one.
WITH a AS (SELECT COUNT(*) AS row_old FROM customer_records), b AS (SELECT COUNT(*) AS row_new FROM customer_snapshot)
SELECT CAST(row_old AS BIGINT) AS row_old, CAST(row_new AS BIGINT) AS row_new, CAST(row_new - row_old AS BIGINT) AS row_change,
  CASE WHEN row_old = 0 THEN NULL ELSE floor((row_new - row_old) * 100.0 / row_old * 100 + 0.5) / 100 END AS row_change_percent
FROM a, b
