-- Bookings per market segment across channels and deposits, largest first.
SELECT min(rtrim(m.market_segment)) AS market_segment, count(*) AS total_bookings
FROM dw_fact_booking f JOIN dw_dim_market_segment m ON f.market_segment_id = m.market_segment_id
GROUP BY lower(rtrim(m.market_segment))
ORDER BY total_bookings DESC
