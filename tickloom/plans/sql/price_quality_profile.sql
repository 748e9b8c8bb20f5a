SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS row_count,
       count(*) FILTER (symbol IS NULL OR event_time IS NULL) AS missing_keys,
       count(*) FILTER (symbol IS NOT NULL AND base_price IS NULL) AS unlisted_symbols,
       count(*) FILTER (price IS NULL) AS missing_prices,
       count(*) FILTER (NOT isfinite(price)) AS non_finite_prices,
       count(*) FILTER (isfinite(price) AND price <= 0) AS non_positive_prices,
       count(*) FILTER (isfinite(high_price) AND isfinite(low_price) AND high_price < low_price)
           AS inverted_ranges,
       count(*) FILTER (
           isfinite(price) AND isfinite(high_price) AND isfinite(low_price)
           AND (price > high_price OR price < low_price)
       ) AS outside_range
FROM price_ticks LEFT JOIN listings USING (symbol)
GROUP BY ALL
