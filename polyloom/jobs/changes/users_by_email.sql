SELECT email, user_id, username, full_name, age, created_at, count(*) OVER (PARTITION BY email) AS user_count
FROM user_profiles
WHERE email IS NOT NULL
QUALIFY user_id = min(user_id) OVER (PARTITION BY email)
