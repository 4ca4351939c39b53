SELECT mine.src_id AS person_id, skill.dst_id AS skill_id,
       count(DISTINCT theirs.src_id) AS colleague_count, min(theirs.src_id) AS first_colleague_id
FROM graph_edges mine
JOIN graph_edges theirs ON theirs.dst_id = mine.dst_id AND theirs.src_id <> mine.src_id
JOIN graph_edges skill ON skill.src_id = theirs.src_id
WHERE mine.rel_type = 'WORKS_FOR' AND theirs.rel_type = 'WORKS_FOR'
  AND skill.rel_type = 'HAS_SKILL' AND skill.skill_level IN ('Advanced', 'Expert')
GROUP BY ALL
