WITH postings AS (
    SELECT term, doc_id, count(*) AS tf
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term FROM documents)
    WHERE term NOT IN ('a', 'an', 'and', 'are', 'as', 'at', 'be', 'but', 'by', 'for', 'if', 'in', 'into', 'is', 'it',
                       'no', 'not', 'of', 'on', 'or', 'such', 'that', 'the', 'their', 'then', 'there', 'these',
                       'they', 'this', 'to', 'was', 'will', 'with')
    GROUP BY ALL
)
SELECT term, count(*) AS doc_count, sum(tf)::BIGINT AS total_count, max(tf) AS max_count,
       first(doc_id ORDER BY tf DESC, doc_id) AS top_doc_id
FROM postings
GROUP BY term
