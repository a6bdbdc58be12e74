-- Revenue per hotel type (case and trailing spaces ignored), largest first.
SELECT min(rtrim(h.hotel_type)) AS hotel_type, sum(f.adr * f.total_stay_nights) AS total_revenue
FROM dw_fact_booking f JOIN dw_dim_hotel h ON f.hotel_id = h.hotel_id
GROUP BY lower(rtrim(h.hotel_type))
ORDER BY total_revenue DESC NULLS LAST
