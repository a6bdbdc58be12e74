-- Bookings and cancellations per hotel type and party size.
SELECT min(rtrim(h.hotel_type)) AS hotel_type, f.total_guests, count(*) AS bookings,
       CAST(coalesce(sum(f.is_canceled), 0) AS BIGINT) AS total_cancellations
FROM dw_fact_booking f JOIN dw_dim_hotel h ON f.hotel_id = h.hotel_id
GROUP BY lower(rtrim(h.hotel_type)), f.total_guests
