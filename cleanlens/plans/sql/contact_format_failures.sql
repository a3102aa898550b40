-- Malformed e-mail and phone values per contact column of the customer export; nulls count as malformed.
WITH f AS (
  SELECT 'email' AS "column", 'email_format' AS "check",
    COUNT(*) FILTER (WHERE email IS NULL OR (email <> '' AND NOT regexp_full_match(email, '^[^@]+@[^@]+\.[^@]+$'))) AS c
  FROM customer_records
  UNION ALL
  SELECT 'phone', 'phone_format', COUNT(*) FILTER (WHERE phone IS NULL OR (phone <> '' AND NOT regexp_matches(phone, '[0-9]{7}')))
  FROM customer_records
  UNION ALL
  SELECT 'alt_mobile', 'phone_format', COUNT(*) FILTER (WHERE alt_mobile IS NULL OR (alt_mobile <> '' AND NOT regexp_matches(alt_mobile, '[0-9]{7}')))
  FROM customer_records
)
SELECT "column", "check", CAST(c AS BIGINT) AS invalid_count FROM f WHERE c > 0
