-- Dashboard panels over all years: monthly revenue, revenue by hotel type,
-- cancellations by market segment.
WITH dated AS (
    SELECT f.*, d.year, d.month_number
    FROM dw_fact_booking f JOIN dw_dim_date d ON f.date_id = d.date_id
)
SELECT 'monthly_revenue' AS panel, year, month_number, CAST(NULL AS VARCHAR) AS hotel_type,
       CAST(NULL AS VARCHAR) AS market_segment, sum(f.adr * f.total_stay_nights) AS total_revenue,
       CAST(NULL AS BIGINT) AS total_cancellations
FROM dated f GROUP BY year, month_number
UNION ALL
SELECT 'hotel_revenue', NULL, NULL, min(rtrim(h.hotel_type)), NULL, sum(f.adr * f.total_stay_nights), NULL
FROM dated f JOIN dw_dim_hotel h ON f.hotel_id = h.hotel_id
GROUP BY lower(rtrim(h.hotel_type))
UNION ALL
SELECT 'segment_cancellations', NULL, NULL, NULL, min(rtrim(m.market_segment)), NULL,
       CAST(sum(f.is_canceled) AS BIGINT)
FROM dated f JOIN dw_dim_market_segment m ON f.market_segment_id = m.market_segment_id
GROUP BY lower(rtrim(m.market_segment))
