WITH users AS (
    SELECT *,
           status IS NOT DISTINCT FROM 'inactive' AS is_match,
           [tag FOR tag IN coalesce(tags, []) IF tag IS DISTINCT FROM 'sale'] AS kept_tags,
           [entry FOR entry IN coalesce(map_entries(prefs), []) IF entry.key NOT IN ('legacy', 'newsletter')] AS kept
    FROM user_profiles
)
SELECT user_id,
       is_match AS matched,
       CASE WHEN is_match THEN coalesce(support_tickets, 0) + 1 ELSE support_tickets END AS support_tickets,
       CASE WHEN NOT is_match THEN address.street END AS street,
       address.city AS city,
       CASE WHEN NOT is_match THEN tags
            WHEN list_contains(kept_tags, 'dormant') THEN kept_tags
            ELSE list_append(kept_tags, 'dormant') END AS tags,
       list_sort(CASE WHEN is_match THEN list_append(kept, {'key': 'newsletter', 'value': 'no'})
                      ELSE map_entries(prefs) END) AS pref_entries
FROM users
