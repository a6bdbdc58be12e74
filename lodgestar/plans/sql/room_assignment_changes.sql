-- Bookings per reserved room type and how many got another type on arrival.
SELECT min(rtrim(r.reserved_room_type)) AS reserved_room_type, count(*) AS total_bookings,
       CAST(count(*) FILTER (WHERE lower(rtrim(r.assigned_room_type))
                                   <> lower(rtrim(r.reserved_room_type))) AS BIGINT)
           AS reassigned_bookings
FROM dw_fact_booking f JOIN dw_dim_room r ON f.room_id = r.room_id
GROUP BY lower(rtrim(r.reserved_room_type))
