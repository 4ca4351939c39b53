WITH entries AS (
    SELECT [lower(trim(replace(part, chr(1), '\,'), ' '))
            FOR part IN string_split(replace(dn, '\,', chr(1)), ',')] AS parts
    FROM user_profiles
    WHERE dn <> ''
), suffixes AS (
    SELECT parts, unnest(range(len(parts))) AS depth FROM entries
)
SELECT array_to_string(parts[depth + 1:], ',') AS base_dn,
       count(*) FILTER (depth = 0) AS base_count,
       count(*) FILTER (depth = 1) AS level_count,
       count(*) AS subtree_count
FROM suffixes
GROUP BY ALL
