WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[\p{L}\p{N}]+') AS words FROM documents
), positions AS (
    SELECT doc_id, lower(unnest(words)) AS word, generate_subscripts(words, 1)::INT AS position FROM texts
), asked AS (
    SELECT query, unnest(string_split(query, ' ')) AS word, len(string_split(query, ' ')) AS word_count
    FROM unnest(['this with', 'it is for', 'that was by the', 'de la que', 'für und der']) AS queries(query)
), found AS (
    SELECT * FROM positions JOIN asked USING (word)
), reached AS (
    SELECT query, doc_id, word, word_count, position - distance AS start, min(distance) AS distance
    FROM found, range(8) AS distances(distance)
    GROUP BY ALL
), runs AS (
    SELECT query, doc_id, start::INT AS start, (max(distance) + 1)::INT AS span
    FROM reached
    GROUP BY query, doc_id, start, word_count
    HAVING count(*) = word_count
)
SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY query, doc_id ORDER BY span, start) = 1
