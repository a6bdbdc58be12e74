-- Bookings, cancellations and cancellation rate per hotel type and month.
SELECT min(rtrim(h.hotel_type)) AS hotel_type, d.year, d.month_number, count(*) AS total_bookings, CAST(coalesce(sum(f.is_canceled), 0) AS BIGINT) AS total_cancellations, CASE WHEN count(f.is_canceled) > 0 THEN coalesce(sum(f.is_canceled), 0) / count(f.is_canceled) END AS cancellation_rate
FROM dw_fact_booking f
JOIN dw_dim_hotel h ON f.hotel_id = h.hotel_id
JOIN dw_dim_date d ON f.date_id = d.date_id
GROUP BY lower(rtrim(h.hotel_type)), d.year, d.month_number
