-- What five filters remove from each language in every order, straight from each document's failures.
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS bad,
           concat(
               CASE WHEN len(words) < 100 THEN 'A' END,
               CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
               CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body) THEN 'C' END,
               CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
               CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
           ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), outcomes AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM judged, steps
)
SELECT part, filter_order, step,
       count(*) FILTER (NOT gone AND NOT fails) AS kept,
       count(*) FILTER (NOT gone AND fails) AS removed,
       count(*) FILTER (gone AND fails) AS redundant,
       count(*) FILTER (failed = filter_order[step]) AS unique_fails,
       count(*) FILTER (NOT gone AND fails AND good) AS good_lost,
       count(*) FILTER (NOT gone AND fails AND bad) AS toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, filter_order[step]) AS BIGINT) AS shapley
FROM outcomes
GROUP BY part, filter_order, step
