-- Revenue and bookings per guest country; null, '' and 'NULL' stay apart.
SELECT min(rtrim(g.country)) AS country, count(*) AS total_bookings, sum(f.adr * f.total_stay_nights) AS total_revenue
FROM dw_fact_booking f JOIN dw_dim_guest g ON f.guest_id = g.guest_id
GROUP BY lower(rtrim(g.country))
ORDER BY total_revenue DESC NULLS LAST
