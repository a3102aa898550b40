-- Balances of the customer export with missing ones (null or NaN) filled by the exact median.
WITH p AS (SELECT balance AS b FROM customer_records WHERE balance IS NOT NULL AND NOT isnan(balance))
SELECT row_id, CASE WHEN balance IS NULL OR isnan(balance) THEN (SELECT median(b) FROM p) ELSE balance END AS balance
FROM customer_records
