-- Cancellation rate per (market segment, hotel type).
SELECT min(rtrim(m.market_segment)) AS market_segment, min(rtrim(h.hotel_type)) AS hotel_type, count(*) AS total_bookings, CAST(coalesce(sum(f.is_canceled), 0) AS BIGINT) AS total_cancellations, CASE WHEN count(f.is_canceled) > 0 THEN coalesce(sum(f.is_canceled), 0) / count(f.is_canceled) END AS cancellation_rate
FROM dw_fact_booking f
JOIN dw_dim_hotel h ON f.hotel_id = h.hotel_id
JOIN dw_dim_market_segment m ON f.market_segment_id = m.market_segment_id
GROUP BY lower(rtrim(m.market_segment)), lower(rtrim(h.hotel_type))
