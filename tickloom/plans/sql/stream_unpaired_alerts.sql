SELECT feed, seq, symbol, event_time, received_at FROM ticks t
WHERE NOT EXISTS (
    SELECT 1 FROM ticks o
    WHERE o.feed <> t.feed AND o.symbol = t.symbol AND o.event_time = t.event_time
      AND abs(date_diff('microsecond', o.received_at, t.received_at)) <= 120e6
)
