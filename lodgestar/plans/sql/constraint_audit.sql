-- Violations per warehouse table of the four declared rules.
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'dw_fact_booking' AS table_name, 'key_null' AS rule, count(*) FILTER (WHERE booking_id IS NULL) AS violations FROM dw_fact_booking
UNION ALL
SELECT 'dw_fact_booking', 'key_duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM dw_fact_booking WHERE booking_id IS NOT NULL GROUP BY booking_id)
UNION ALL
SELECT 'dw_fact_booking', 'natural_duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM dw_fact_booking GROUP BY date_id, hotel_id, guest_id, market_segment_id, room_id, stay_id, booking_status_id, is_canceled, lead_time, adr, total_stay_nights, total_guests)
UNION ALL
SELECT 'dw_fact_booking', 'too_long', 0
UNION ALL
SELECT 'dw_dim_date' AS table_name, 'key_null' AS rule, count(*) FILTER (WHERE date_id IS NULL) AS violations FROM dw_dim_date
UNION ALL
SELECT 'dw_dim_date', 'key_duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM dw_dim_date WHERE date_id IS NOT NULL GROUP BY date_id)
UNION ALL
SELECT 'dw_dim_date', 'natural_duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM dw_dim_date GROUP BY full_date, reservation_status_date)
UNION ALL
SELECT 'dw_dim_date', 'too_long', count(*) FILTER (WHERE coalesce(length(month_name) > 20, false)) FROM dw_dim_date
UNION ALL
SELECT 'dw_dim_hotel' AS table_name, 'key_null' AS rule, count(*) FILTER (WHERE hotel_id IS NULL) AS violations FROM dw_dim_hotel
UNION ALL
SELECT 'dw_dim_hotel', 'key_duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM dw_dim_hotel WHERE hotel_id IS NOT NULL GROUP BY hotel_id)
UNION ALL
SELECT 'dw_dim_hotel', 'natural_duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM dw_dim_hotel GROUP BY lower(rtrim(hotel_type)))
UNION ALL
SELECT 'dw_dim_hotel', 'too_long', count(*) FILTER (WHERE coalesce(length(hotel_type) > 50, false)) FROM dw_dim_hotel
UNION ALL
SELECT 'dw_dim_guest' AS table_name, 'key_null' AS rule, count(*) FILTER (WHERE guest_id IS NULL) AS violations FROM dw_dim_guest
UNION ALL
SELECT 'dw_dim_guest', 'key_duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM dw_dim_guest WHERE guest_id IS NOT NULL GROUP BY guest_id)
UNION ALL
SELECT 'dw_dim_guest', 'natural_duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM dw_dim_guest GROUP BY lower(rtrim(coalesce(country, ''))), lower(rtrim(customer_type)), is_repeated_guest, previous_cancellations, previous_not_canceled, adults, children, babies)
UNION ALL
SELECT 'dw_dim_guest', 'too_long', count(*) FILTER (WHERE coalesce(length(country) > 5, false) OR coalesce(length(customer_type) > 50, false)) FROM dw_dim_guest
UNION ALL
SELECT 'dw_dim_market_segment' AS table_name, 'key_null' AS rule, count(*) FILTER (WHERE market_segment_id IS NULL) AS violations FROM dw_dim_market_segment
UNION ALL
SELECT 'dw_dim_market_segment', 'key_duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM dw_dim_market_segment WHERE market_segment_id IS NOT NULL GROUP BY market_segment_id)
UNION ALL
SELECT 'dw_dim_market_segment', 'natural_duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM dw_dim_market_segment GROUP BY lower(rtrim(market_segment)), lower(rtrim(distribution_channel)), lower(rtrim(deposit_type)))
UNION ALL
SELECT 'dw_dim_market_segment', 'too_long', count(*) FILTER (WHERE coalesce(length(market_segment) > 50, false) OR coalesce(length(distribution_channel) > 50, false) OR coalesce(length(deposit_type) > 50, false)) FROM dw_dim_market_segment
UNION ALL
SELECT 'dw_dim_room' AS table_name, 'key_null' AS rule, count(*) FILTER (WHERE room_id IS NULL) AS violations FROM dw_dim_room
UNION ALL
SELECT 'dw_dim_room', 'key_duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM dw_dim_room WHERE room_id IS NOT NULL GROUP BY room_id)
UNION ALL
SELECT 'dw_dim_room', 'natural_duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM dw_dim_room GROUP BY lower(rtrim(reserved_room_type)), lower(rtrim(assigned_room_type)), booking_changes)
UNION ALL
SELECT 'dw_dim_room', 'too_long', count(*) FILTER (WHERE coalesce(length(reserved_room_type) > 10, false) OR coalesce(length(assigned_room_type) > 10, false)) FROM dw_dim_room
UNION ALL
SELECT 'dw_dim_stay' AS table_name, 'key_null' AS rule, count(*) FILTER (WHERE stay_id IS NULL) AS violations FROM dw_dim_stay
UNION ALL
SELECT 'dw_dim_stay', 'key_duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM dw_dim_stay WHERE stay_id IS NOT NULL GROUP BY stay_id)
UNION ALL
SELECT 'dw_dim_stay', 'natural_duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM dw_dim_stay GROUP BY week_nights, weekend_nights, total_nights, required_car_parking_spaces, total_special_requests)
UNION ALL
SELECT 'dw_dim_stay', 'too_long', 0
UNION ALL
SELECT 'dw_dim_booking_status' AS table_name, 'key_null' AS rule, count(*) FILTER (WHERE booking_status_id IS NULL) AS violations FROM dw_dim_booking_status
UNION ALL
SELECT 'dw_dim_booking_status', 'key_duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM dw_dim_booking_status WHERE booking_status_id IS NOT NULL GROUP BY booking_status_id)
UNION ALL
SELECT 'dw_dim_booking_status', 'natural_duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM dw_dim_booking_status GROUP BY lower(rtrim(reservation_status)), cancellation_flag)
UNION ALL
SELECT 'dw_dim_booking_status', 'too_long', count(*) FILTER (WHERE coalesce(length(reservation_status) > 50, false)) FROM dw_dim_booking_status
) t
