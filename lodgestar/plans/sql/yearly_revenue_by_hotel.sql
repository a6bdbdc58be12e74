-- Revenue per arrival year and hotel type.
SELECT d.year, min(rtrim(h.hotel_type)) AS hotel_type, sum(f.adr * f.total_stay_nights) AS total_revenue
FROM dw_fact_booking f
JOIN dw_dim_hotel h ON f.hotel_id = h.hotel_id
JOIN dw_dim_date d ON f.date_id = d.date_id
GROUP BY d.year, lower(rtrim(h.hotel_type))
ORDER BY d.year NULLS FIRST, hotel_type NULLS FIRST
