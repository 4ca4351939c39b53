SELECT user_id AS person_id, partnership.dst_id AS partner_id, count(DISTINCT job.dst_id) AS employer_count
FROM user_profiles
JOIN graph_edges job ON job.src_id = user_id AND job.rel_type = 'WORKS_FOR'
JOIN graph_edges partnership ON partnership.src_id = job.dst_id AND partnership.rel_type = 'PARTNERS_WITH'
WHERE status = 'active'
GROUP BY ALL
