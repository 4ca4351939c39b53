WITH purchases AS (
    SELECT DISTINCT src_id AS person, product_id AS item
    FROM graph_edges JOIN products ON product_id = dst_id
    WHERE rel_type = 'PURCHASED'
), scores AS (
    SELECT mine.person, further.item, count(*) AS score
    FROM purchases mine
    JOIN purchases shared ON shared.item = mine.item AND shared.person <> mine.person
    JOIN purchases further ON further.person = shared.person
    GROUP BY ALL
)
SELECT person AS person_id,
       row_number() OVER (PARTITION BY person ORDER BY score DESC, product_id)::INT AS rec_rank,
       product_id, product_name, price, score
FROM scores ANTI JOIN purchases USING (person, item) JOIN products ON product_id = item
QUALIFY rec_rank <= 3
