WITH users AS (
    SELECT *, CASE WHEN json_valid(extra) AND ltrim(extra) LIKE '{%' THEN extra ELSE '{}' END::JSON AS j
    FROM user_profiles
)
SELECT user_id, username, address.city AS city, len(tags)::INT AS tag_count,
       json_exists(j, '$.phone') AS has_phone,
       CASE WHEN json_type(j, '$.credits') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(j, '$.credits') = 'VARCHAR' THEN 'string'
            ELSE coalesce(lower(json_type(j, '$.credits')), 'missing') END AS credits_type,
       CASE WHEN credits_type = 'number' THEN (j ->> '$.credits')::DOUBLE END AS credits
FROM users
WHERE age BETWEEN 25 AND 40
  AND list_has_any(tags, ['python', 'gaming'])
  AND status IS DISTINCT FROM 'suspended'
  AND (j ->> '$.profile.tier') IS DISTINCT FROM 'free'
