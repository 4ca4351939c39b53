WITH messages AS (
    SELECT DISTINCT message_id, payload, CASE WHEN json_valid(payload) THEN payload::JSON END AS j
    FROM broker_messages
    WHERE topic = 'orders'
), checked AS (
    SELECT *, j ->> 'order_id' AS id, TRY_CAST(j ->> 'total' AS DECIMAL(10, 2)) AS amount,
           CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN json_type(j -> 'order_id') IS DISTINCT FROM 'VARCHAR' OR id = '' THEN 'no_order_id'
                WHEN amount IS NULL OR json_type(j -> 'total') = 'VARCHAR' THEN 'bad_total' END AS fault
    FROM messages
), decided AS (
    SELECT *, fault IS NULL AND message_id = min(message_id) OVER (PARTITION BY id, fault) AS inserted FROM checked
)
SELECT message_id,
       CASE WHEN inserted THEN 'inserted' ELSE coalesce(fault, 'duplicate') END AS outcome,
       CASE WHEN inserted THEN id END AS order_id,
       CASE WHEN inserted THEN amount END AS total,
       CASE WHEN inserted THEN coalesce(json_array_length(j -> 'items'), 0)::INT END AS item_count,
       CASE WHEN NOT inserted THEN payload END AS raw_payload
FROM decided
