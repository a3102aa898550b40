-- Ages of the customer export with missing ones filled by the mean age.
SELECT row_id, COALESCE(CAST(age AS DOUBLE), (SELECT AVG(age) FROM customer_records)) AS age FROM customer_records
