SELECT topic, partition_id, msg_offset, (row_number() OVER arrival - 1) // 10000 AS batch_no,
       (row_number() OVER arrival - 1) % 10000 + 1 AS batch_position
FROM texts WHERE object IS NOT NULL AND topic IN ('stock_prices', 'stock_volumes')
WINDOW arrival AS (PARTITION BY topic ORDER BY received_at, partition_id, msg_offset)
