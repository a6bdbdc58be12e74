-- Row counts of the eight warehouse tables.
SELECT 'dw_fact_booking' AS table_name, count(*) AS row_count FROM dw_fact_booking
UNION ALL SELECT 'dw_dim_date', count(*) FROM dw_dim_date
UNION ALL SELECT 'dw_dim_hotel', count(*) FROM dw_dim_hotel
UNION ALL SELECT 'dw_dim_guest', count(*) FROM dw_dim_guest
UNION ALL SELECT 'dw_dim_market_segment', count(*) FROM dw_dim_market_segment
UNION ALL SELECT 'dw_dim_room', count(*) FROM dw_dim_room
UNION ALL SELECT 'dw_dim_stay', count(*) FROM dw_dim_stay
UNION ALL SELECT 'dw_dim_booking_status', count(*) FROM dw_dim_booking_status
