-- Cancellations by market segment (rows) and hotel type (columns).
SELECT min(rtrim(m.market_segment)) AS market_segment,
       CAST(coalesce(sum(f.is_canceled) FILTER (WHERE lower(rtrim(h.hotel_type)) = 'city hotel'), 0) AS BIGINT) AS city_hotel,
       CAST(coalesce(sum(f.is_canceled) FILTER (WHERE lower(rtrim(h.hotel_type)) = 'resort hotel'), 0) AS BIGINT) AS resort_hotel
FROM dw_fact_booking f
JOIN dw_dim_hotel h ON f.hotel_id = h.hotel_id
JOIN dw_dim_market_segment m ON f.market_segment_id = m.market_segment_id
GROUP BY lower(rtrim(m.market_segment))
