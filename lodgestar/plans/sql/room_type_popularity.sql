-- Bookings per reserved room type, largest first.
SELECT min(rtrim(r.reserved_room_type)) AS reserved_room_type, count(*) AS times_booked
FROM dw_fact_booking f JOIN dw_dim_room r ON f.room_id = r.room_id
GROUP BY lower(rtrim(r.reserved_room_type))
ORDER BY times_booked DESC
