-- Five guest profiles with most bookings (ties broken by the smaller id).
SELECT f.guest_id, count(*) AS total_bookings
FROM dw_fact_booking f JOIN dw_dim_guest g ON f.guest_id = g.guest_id
GROUP BY f.guest_id
ORDER BY total_bookings DESC, f.guest_id
LIMIT 5
