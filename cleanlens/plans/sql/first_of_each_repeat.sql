-- Rows of the customer export with the lowest row_id of each group of rows equal apart from row_id.
SELECT * FROM customer_records
WHERE row_id IN (
  SELECT MIN(row_id) FROM customer_records
  GROUP BY CustomerID, CustomerIdentifier, name, email, phone, alt_mobile, city, age, balance, orders_count,
    signup_date, segment, paid, notes, last_modified)
