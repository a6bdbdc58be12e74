-- Facts whose key is null or names no dimension row, per foreign key.
SELECT 'date_id' AS foreign_key, count(*) FILTER (WHERE d.date_id IS NULL) AS orphan_rows
FROM dw_fact_booking f LEFT JOIN dw_dim_date d ON f.date_id = d.date_id
UNION ALL SELECT 'hotel_id', count(*) FILTER (WHERE d.hotel_id IS NULL)
FROM dw_fact_booking f LEFT JOIN dw_dim_hotel d ON f.hotel_id = d.hotel_id
UNION ALL SELECT 'guest_id', count(*) FILTER (WHERE d.guest_id IS NULL)
FROM dw_fact_booking f LEFT JOIN dw_dim_guest d ON f.guest_id = d.guest_id
UNION ALL SELECT 'market_segment_id', count(*) FILTER (WHERE d.market_segment_id IS NULL)
FROM dw_fact_booking f LEFT JOIN dw_dim_market_segment d ON f.market_segment_id = d.market_segment_id
UNION ALL SELECT 'room_id', count(*) FILTER (WHERE d.room_id IS NULL)
FROM dw_fact_booking f LEFT JOIN dw_dim_room d ON f.room_id = d.room_id
UNION ALL SELECT 'stay_id', count(*) FILTER (WHERE d.stay_id IS NULL)
FROM dw_fact_booking f LEFT JOIN dw_dim_stay d ON f.stay_id = d.stay_id
UNION ALL SELECT 'booking_status_id', count(*) FILTER (WHERE d.booking_status_id IS NULL)
FROM dw_fact_booking f LEFT JOIN dw_dim_booking_status d ON f.booking_status_id = d.booking_status_id
