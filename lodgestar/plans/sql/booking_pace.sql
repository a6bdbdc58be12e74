WITH booked AS (
    SELECT h.hotel_type, d.full_date, f.total_stay_nights, n.days_before,
           f.lead_time >= n.days_before
           AND (f.is_canceled = 0 OR d.reservation_status_date > d.full_date - n.days_before) AS counts
    FROM dw_fact_booking f
    JOIN dw_dim_hotel h USING (hotel_id)
    JOIN dw_dim_date d USING (date_id)
    CROSS JOIN (VALUES (0), (7), (30), (90), (180), (365)) n(days_before)
    WHERE d.full_date IS NOT NULL AND f.lead_time IS NOT NULL AND f.is_canceled IS NOT NULL
      AND (f.is_canceled = 0 OR d.reservation_status_date IS NOT NULL))
SELECT min(rtrim(hotel_type)) AS hotel_type, CAST(year(full_date) AS INTEGER) AS year,
       CAST(month(full_date) AS INTEGER) AS month_number, days_before,
       count(*) FILTER (counts) AS bookings,
       CAST(coalesce(sum(total_stay_nights) FILTER (counts), 0) AS BIGINT) AS room_nights
FROM booked
GROUP BY lower(rtrim(hotel_type)), year(full_date), month(full_date), days_before
