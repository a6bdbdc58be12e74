-- Bookings per hotel type.
SELECT min(rtrim(h.hotel_type)) AS hotel_type, count(*) AS total_bookings
FROM dw_fact_booking f JOIN dw_dim_hotel h ON f.hotel_id = h.hotel_id
GROUP BY lower(rtrim(h.hotel_type))
