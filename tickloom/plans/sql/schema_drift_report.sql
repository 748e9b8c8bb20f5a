SELECT topic, field_name, kind AS json_type,
       is_measure OR field_name IN ('symbol', 'timestamp') AS is_declared,
       count(*) AS message_count, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM wire_fields GROUP BY ALL
