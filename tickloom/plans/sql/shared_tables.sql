-- Inputs that several statements share. Those that a statement does not use are not evaluated.
WITH prices AS (
    SELECT * REPLACE (
        if(isfinite(price), price, NULL) AS price,
        if(isfinite(open_price), open_price, NULL) AS open_price,
        if(isfinite(high_price), high_price, NULL) AS high_price,
        if(isfinite(low_price), low_price, NULL) AS low_price
    )
    FROM price_ticks WHERE event_time IS NOT NULL AND length(symbol) <= 6
), volumes AS (
    SELECT * REPLACE (if(isfinite(volume), volume, NULL) AS volume)
    FROM volume_ticks WHERE event_time IS NOT NULL AND length(symbol) <= 6
), ticks AS (
    SELECT 'price' AS feed, * FROM prices UNION ALL BY NAME SELECT 'volume' AS feed, * FROM volumes
), averaged_prices AS (
    SELECT *,
           avg(price) OVER (PARTITION BY symbol ORDER BY event_time, seq ROWS 4 PRECEDING)
               AS history_avg,
           avg(price) OVER (PARTITION BY symbol, batch_id ORDER BY event_time, seq ROWS 4 PRECEDING)
               AS batch_avg
    FROM prices
), averaged_volumes AS (
    SELECT *,
           avg(volume) OVER (PARTITION BY symbol ORDER BY event_time, seq ROWS 4 PRECEDING)
               AS history_avg,
           avg(volume) OVER (
               PARTITION BY symbol, batch_id ORDER BY event_time, seq ROWS 4 PRECEDING
           ) AS batch_avg
    FROM volumes
), first_prices AS (
    SELECT * FROM prices QUALIFY seq = min(seq) OVER (PARTITION BY symbol, event_time)
), first_volumes AS (
    SELECT * FROM volumes QUALIFY seq = min(seq) OVER (PARTITION BY symbol, event_time)
), trades AS (
    SELECT symbol, event_time, price, open_price, volume
    FROM first_prices JOIN first_volumes USING (symbol, event_time)
    WHERE price > 0 AND volume > 0
), hourly_returns AS (
    SELECT symbol, hour_start, close,
           lag(close) OVER (PARTITION BY symbol ORDER BY hour_start) AS previous_close,
           ln(close / previous_close) AS hour_return
    FROM (
        SELECT symbol, date_trunc('hour', event_time) AS hour_start,
               last(price ORDER BY event_time, seq) AS close
        FROM prices WHERE price > 0 GROUP BY ALL
    )
    QUALIFY previous_close IS NOT NULL
), correlations AS (
    SELECT a.symbol, b.symbol AS peer_symbol, corr(a.hour_return, b.hour_return) AS correlation,
           count(*) AS shared_hours
    FROM hourly_returns a JOIN hourly_returns b USING (hour_start)
    WHERE a.symbol <> b.symbol
    GROUP BY a.symbol, b.symbol
    HAVING count(*) >= 20 AND min(a.hour_return) < max(a.hour_return)
       AND min(b.hour_return) < max(b.hour_return)
), texts AS (
    SELECT *, try(decode(payload)) AS body,
           if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS object
    FROM feed_messages
), wire_fields AS (
    SELECT topic, partition_id, msg_offset, received_at, field.key AS field_name,
           CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'number'
                WHEN 'BIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number' ELSE lower(field.type)
           END AS kind,
           field.value ->> '$' AS content,
           if(topic = 'stock_volumes', field.key = 'volume',
              field.key IN ('price', 'open_price', 'high_price', 'low_price')) AS is_measure,
           try_cast(content AS DOUBLE) AS number,
           if(is_measure AND isfinite(number), number, NULL) AS measure
    FROM texts, json_each(object) AS field
    WHERE topic IN ('stock_prices', 'stock_volumes')
    QUALIFY field.id = max(field.id) OVER (PARTITION BY topic, partition_id, msg_offset, field.key)
), wire_records AS (
    SELECT topic, partition_id, msg_offset,
           max(content) FILTER (field_name = 'symbol' AND kind = 'string') AS symbol,
           max(try_cast(content AS TIMESTAMP)) FILTER (
               field_name = 'timestamp'
               AND content SIMILAR TO '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
           ) AS event_time,
           max(measure) FILTER (field_name = 'price') AS price,
           max(measure) FILTER (field_name = 'open_price') AS open_price,
           max(measure) FILTER (field_name = 'high_price') AS high_price,
           max(measure) FILTER (field_name = 'low_price') AS low_price,
           max(measure) FILTER (field_name = 'volume') AS volume,
           bool_or(is_measure AND kind NOT IN ('number', 'null')) AS has_bad_measure
    FROM wire_fields GROUP BY ALL
), classified_messages AS (
    SELECT *, time_bucket(INTERVAL 2 MINUTES, received_at) AS run_start,
           CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
                WHEN body IS NULL THEN 'bad_utf8'
                WHEN object IS NULL THEN 'bad_json'
                WHEN has_bad_measure THEN 'bad_measure'
                WHEN symbol IS NULL OR length(symbol) > 6 THEN 'bad_symbol'
                WHEN event_time IS NULL THEN 'bad_timestamp'
           END AS reason
    FROM texts LEFT JOIN wire_records USING (topic, partition_id, msg_offset)
    WHERE topic IN ('stock_prices', 'stock_volumes')
), wire_ticks AS (
    SELECT *, avg(price) OVER frame AS price_moving_avg,
           avg(volume) OVER frame AS trading_volume_moving_avg
    FROM classified_messages WHERE reason IS NULL
    WINDOW frame AS (
        PARTITION BY topic, run_start, symbol
        ORDER BY event_time, partition_id, msg_offset ROWS 4 PRECEDING
    )
)
