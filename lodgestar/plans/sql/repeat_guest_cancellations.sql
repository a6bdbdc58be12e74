-- Cancellations of repeat and first-time guest profiles.
SELECT g.is_repeated_guest, count(*) AS total_bookings, CAST(coalesce(sum(f.is_canceled), 0) AS BIGINT) AS total_cancellations, CASE WHEN count(f.is_canceled) > 0 THEN coalesce(sum(f.is_canceled), 0) / count(f.is_canceled) END AS cancellation_rate
FROM dw_fact_booking f JOIN dw_dim_guest g ON f.guest_id = g.guest_id
GROUP BY g.is_repeated_guest
