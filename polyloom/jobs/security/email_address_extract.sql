WITH found AS (
    SELECT DISTINCT log_id, message,
           regexp_extract_all(message, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') AS addresses
    FROM app_logs
)
SELECT log_id, addresses,
       list_sort(list_distinct([lower(split_part(address, '@', 2)) FOR address IN addresses])) AS domains,
       regexp_replace(message, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}', '[email]', 'g') AS masked_message
FROM found
WHERE len(addresses) > 0
