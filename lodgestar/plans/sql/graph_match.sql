-- Per booking: its guest profile, hotel type and market segment.
SELECT f.booking_id, f.guest_id, rtrim(h.hotel_type) AS hotel_type,
       rtrim(m.market_segment) AS market_segment
FROM dw_fact_booking f
JOIN dw_dim_guest g ON f.guest_id = g.guest_id
JOIN dw_dim_hotel h ON f.hotel_id = h.hotel_id
JOIN dw_dim_market_segment m ON f.market_segment_id = m.market_segment_id
