-- The cleaning step: first row of each group equal apart from the two id columns, without CustomerIdentifier.
SELECT row_id, CustomerID, name, email, phone, alt_mobile, city, age, balance, orders_count, signup_date, segment,
  paid, notes, last_modified
FROM customer_records
WHERE row_id IN (
  SELECT MIN(row_id) FROM customer_records
  GROUP BY name, email, phone, alt_mobile, city, age, balance, orders_count, signup_date, segment, paid, notes,
    last_modified)
