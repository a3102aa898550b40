WITH known AS (
    SELECT row_id, last_modified, orders_count, CASE WHEN NOT isnan(balance) THEN balance END AS balance
    FROM customer_records
), ordered AS (
    SELECT row_id, balance,
           sum(coalesce(orders_count, 0)) OVER (ORDER BY last_modified, row_id) AS orders_so_far,
           last_value(balance IGNORE NULLS) OVER (
               ORDER BY last_modified, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_balance
    FROM known
)
SELECT row_id, orders_so_far, previous_balance, balance - previous_balance AS balance_change
FROM ordered
