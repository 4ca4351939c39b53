WITH listed AS (
    SELECT DISTINCT group_id, lower(trim(member, ' ')) AS member_name
    FROM (SELECT group_id, unnest(members) AS member FROM directory_groups)
    WHERE trim(member, ' ') <> ''
), accounts AS (
    SELECT lower(trim(username, ' ')) AS member_name, user_id, dn AS member_dn
    FROM user_profiles
    QUALIFY row_number() OVER (PARTITION BY member_name ORDER BY user_id) = 1
)
SELECT group_id, group_name, member_name, user_id, member_dn,
       count(member_name) OVER (PARTITION BY group_id) AS member_count
FROM directory_groups LEFT JOIN listed USING (group_id) LEFT JOIN accounts USING (member_name)
