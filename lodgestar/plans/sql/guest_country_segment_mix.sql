-- Bookings and revenue per (guest country, market segment), largest revenue first.
SELECT min(rtrim(g.country)) AS country, min(rtrim(m.market_segment)) AS market_segment,
       count(*) AS total_bookings, sum(f.adr * f.total_stay_nights) AS total_revenue
FROM dw_fact_booking f
JOIN dw_dim_guest g ON f.guest_id = g.guest_id
JOIN dw_dim_market_segment m ON f.market_segment_id = m.market_segment_id
GROUP BY lower(rtrim(g.country)), lower(rtrim(m.market_segment))
ORDER BY total_revenue DESC NULLS LAST
