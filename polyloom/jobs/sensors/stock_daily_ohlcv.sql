WITH messages AS (
    SELECT DISTINCT message_id, ts, msg_key, CASE WHEN json_valid(payload) THEN payload::JSON END AS j
    FROM broker_messages
    WHERE topic = 'stock-prices' AND msg_key IS NOT NULL
), bars AS (
    SELECT *,
           [CASE WHEN json_type(j -> name) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> name)::DOUBLE END
            FOR name IN ['open', 'high', 'low', 'close']] AS prices,
           CASE WHEN json_type(j -> 'volume') IN ('BIGINT', 'UBIGINT') THEN (j ->> 'volume')::BIGINT END AS volume
    FROM messages
    WHERE json_type(j) = 'OBJECT'
)
SELECT msg_key AS symbol, ts::DATE AS trade_date,
       first(prices[1] ORDER BY ts, message_id) AS open_price,
       max(prices[2]) AS high_price,
       min(prices[3]) AS low_price,
       last(prices[4] ORDER BY ts, message_id) AS close_price,
       sum(volume)::BIGINT AS total_volume,
       count(*) AS bar_count
FROM bars
GROUP BY ALL
