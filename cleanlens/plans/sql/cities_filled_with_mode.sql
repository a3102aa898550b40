-- Cities of the customer export with nulls filled by the most frequent city (ties to the smallest).
WITH m AS (SELECT city FROM customer_records WHERE city IS NOT NULL GROUP BY city ORDER BY COUNT(*) DESC, city LIMIT 1)
SELECT row_id, COALESCE(city, (SELECT city FROM m)) AS city FROM customer_records
