-- The staged customers that are neither dropped nor rejected, trimmed and typed.
SELECT TRY_CAST(customer_id AS BIGINT) AS customer_id, customer_name, city, currency
FROM (SELECT trim(COLUMNS(*), ' ') FROM stg_dim_customers) AS trimmed
WHERE regexp_full_match(trimmed.customer_id, '\d{1,18}')
    AND (length(customer_name) > 255 OR length(city) > 255 OR length(currency) > 10) IS NOT TRUE
