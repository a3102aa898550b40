-- Segments of the customer export with nulls filled by a constant label.
SELECT row_id, COALESCE(segment, 'unassigned') AS segment FROM customer_records
