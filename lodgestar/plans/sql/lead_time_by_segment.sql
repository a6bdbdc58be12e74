-- Lead time statistics per market segment.
SELECT min(rtrim(m.market_segment)) AS market_segment, count(*) AS bookings,
       avg(f.lead_time) AS avg_lead_time, min(f.lead_time) AS min_lead_time,
       max(f.lead_time) AS max_lead_time
FROM dw_fact_booking f JOIN dw_dim_market_segment m ON f.market_segment_id = m.market_segment_id
GROUP BY lower(rtrim(m.market_segment))
