-- Each balance of the customer export minus the mean present balance.
SELECT row_id, balance,
  CASE WHEN balance IS NULL OR isnan(balance) THEN NULL
       ELSE balance - (SELECT AVG(balance) FROM customer_records WHERE NOT isnan(balance)) END AS balance_vs_mean
FROM customer_records
