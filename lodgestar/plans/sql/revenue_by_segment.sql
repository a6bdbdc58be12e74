-- Revenue per market segment, largest first.
SELECT min(rtrim(m.market_segment)) AS market_segment, sum(f.adr * f.total_stay_nights) AS total_revenue
FROM dw_fact_booking f JOIN dw_dim_market_segment m ON f.market_segment_id = m.market_segment_id
GROUP BY lower(rtrim(m.market_segment))
ORDER BY total_revenue DESC NULLS LAST
