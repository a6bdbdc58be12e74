-- Booking -> dimension row edges for every non-null, existing key.
SELECT f.booking_id AS src, 'date_id' AS relationship, f.date_id AS dst
FROM dw_fact_booking f WHERE f.date_id IN (SELECT date_id FROM dw_dim_date)
UNION ALL SELECT f.booking_id, 'hotel_id', f.hotel_id
FROM dw_fact_booking f WHERE f.hotel_id IN (SELECT hotel_id FROM dw_dim_hotel)
UNION ALL SELECT f.booking_id, 'guest_id', f.guest_id
FROM dw_fact_booking f WHERE f.guest_id IN (SELECT guest_id FROM dw_dim_guest)
UNION ALL SELECT f.booking_id, 'market_segment_id', f.market_segment_id
FROM dw_fact_booking f WHERE f.market_segment_id IN (SELECT market_segment_id FROM dw_dim_market_segment)
UNION ALL SELECT f.booking_id, 'room_id', f.room_id
FROM dw_fact_booking f WHERE f.room_id IN (SELECT room_id FROM dw_dim_room)
UNION ALL SELECT f.booking_id, 'stay_id', f.stay_id
FROM dw_fact_booking f WHERE f.stay_id IN (SELECT stay_id FROM dw_dim_stay)
UNION ALL SELECT f.booking_id, 'booking_status_id', f.booking_status_id
FROM dw_fact_booking f WHERE f.booking_status_id IN (SELECT booking_status_id FROM dw_dim_booking_status)
