WITH old AS (
    SELECT CustomerID, row_id, name, email, city, CAST(age AS DOUBLE) AS age,
           CASE WHEN NOT isnan(balance) THEN balance END AS balance, signup_date, segment
    FROM customer_records
    WHERE CustomerID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY row_id) = 1
), new AS (
    SELECT CustomerID, row_id, name, email_address AS email, city,
           CASE WHEN regexp_full_match(replace(trim(age, E' \t\r\n'), ',', ''), '[-+]?[0-9]+(\.[0-9]+)?')
                THEN CAST(replace(trim(age, E' \t\r\n'), ',', '') AS DOUBLE) END AS age,
           CASE WHEN NOT isnan(balance) THEN balance END AS balance, signup_date, segment
    FROM customer_snapshot
    WHERE CustomerID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY row_id) = 1
), met AS (
    SELECT coalesce(old.CustomerID, new.CustomerID) AS CustomerID,
           CASE WHEN new.row_id IS NULL THEN 'removed' WHEN old.row_id IS NULL THEN 'added' ELSE 'changed' END AS change,
           list_filter([
               CASE WHEN old.name IS DISTINCT FROM new.name THEN 'name' END,
               CASE WHEN old.email IS DISTINCT FROM new.email THEN 'email' END,
               CASE WHEN old.city IS DISTINCT FROM new.city THEN 'city' END,
               CASE WHEN old.age IS DISTINCT FROM new.age THEN 'age' END,
               CASE WHEN old.balance IS DISTINCT FROM new.balance THEN 'balance' END,
               CASE WHEN old.signup_date IS DISTINCT FROM new.signup_date THEN 'signup_date' END,
               CASE WHEN old.segment IS DISTINCT FROM new.segment THEN 'segment' END], lambda c: c IS NOT NULL) AS columns,
           old.row_id AS old_row_id, new.row_id AS new_row_id
    FROM old FULL JOIN new ON old.CustomerID = new.CustomerID
)
SELECT CustomerID, change, CASE WHEN change = 'changed' THEN columns END AS changed_columns, old_row_id, new_row_id
FROM met
WHERE change <> 'changed' OR len(columns) > 0
