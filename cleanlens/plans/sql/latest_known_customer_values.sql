WITH both_exports AS (
    SELECT CustomerID, name, email, phone, alt_mobile, city, CAST(age AS DOUBLE) AS age, balance, orders_count, signup_date,
           segment, NULL AS tier, paid, notes, last_modified AS changed, 0 AS export, row_id
    FROM customer_records
    UNION ALL
    SELECT CustomerID, name, email_address, NULL, NULL, city,
           CASE WHEN regexp_full_match(replace(trim(age, E' \t\r\n'), ',', ''), '[-+]?[0-9]+(\.[0-9]+)?')
                THEN CAST(replace(trim(age, E' \t\r\n'), ',', '') AS DOUBLE) END,
           balance, NULL, signup_date, segment, tier, NULL, NULL, updated_at, 1, row_id
    FROM customer_snapshot
)
SELECT CustomerID,
       last(name ORDER BY changed, export, row_id) FILTER (name IS NOT NULL) AS name,
       last(email ORDER BY changed, export, row_id) FILTER (email IS NOT NULL) AS email,
       last(phone ORDER BY changed, export, row_id) FILTER (phone IS NOT NULL) AS phone,
       last(alt_mobile ORDER BY changed, export, row_id) FILTER (alt_mobile IS NOT NULL) AS alt_mobile,
       last(city ORDER BY changed, export, row_id) FILTER (city IS NOT NULL) AS city,
       last(age ORDER BY changed, export, row_id) FILTER (age IS NOT NULL) AS age,
       last(balance ORDER BY changed, export, row_id) FILTER (balance IS NOT NULL AND NOT isnan(balance)) AS balance,
       last(orders_count ORDER BY changed, export, row_id) FILTER (orders_count IS NOT NULL) AS orders_count,
       last(signup_date ORDER BY changed, export, row_id) FILTER (signup_date IS NOT NULL) AS signup_date,
       last(segment ORDER BY changed, export, row_id) FILTER (segment IS NOT NULL) AS segment,
       last(tier ORDER BY changed, export, row_id) FILTER (tier IS NOT NULL) AS tier,
       last(paid ORDER BY changed, export, row_id) FILTER (paid IS NOT NULL) AS paid,
       last(notes ORDER BY changed, export, row_id) FILTER (notes IS NOT NULL) AS notes,
       max(changed) AS last_changed
FROM both_exports
WHERE CustomerID IS NOT NULL
GROUP BY CustomerID
