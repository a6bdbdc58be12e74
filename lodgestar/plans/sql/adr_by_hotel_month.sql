-- Mean daily rate per hotel type, arrival year and month.
SELECT min(rtrim(h.hotel_type)) AS hotel_type, d.year, d.month_number,
       avg(f.adr) AS avg_adr, count(*) AS bookings
FROM dw_fact_booking f
JOIN dw_dim_hotel h ON f.hotel_id = h.hotel_id
JOIN dw_dim_date d ON f.date_id = d.date_id
GROUP BY lower(rtrim(h.hotel_type)), d.year, d.month_number
