-- Per (column, issue) the extract rows showing it; only issues seen.
SELECT * FROM (
SELECT 'extract_file' AS column_name, 'null' AS issue, count(*) FILTER (WHERE extract_file IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'source_line' AS column_name, 'null' AS issue, count(*) FILTER (WHERE source_line IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'extracted_at' AS column_name, 'null' AS issue, count(*) FILTER (WHERE extracted_at IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'hotel' AS column_name, 'null' AS issue, count(*) FILTER (WHERE hotel IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'is_canceled' AS column_name, 'null' AS issue, count(*) FILTER (WHERE is_canceled IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'lead_time' AS column_name, 'null' AS issue, count(*) FILTER (WHERE lead_time IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'arrival_date_year' AS column_name, 'null' AS issue, count(*) FILTER (WHERE arrival_date_year IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'arrival_date_month' AS column_name, 'null' AS issue, count(*) FILTER (WHERE arrival_date_month IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'arrival_date_week_number' AS column_name, 'null' AS issue, count(*) FILTER (WHERE arrival_date_week_number IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'arrival_date_day_of_month' AS column_name, 'null' AS issue, count(*) FILTER (WHERE arrival_date_day_of_month IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'stays_in_weekend_nights' AS column_name, 'null' AS issue, count(*) FILTER (WHERE stays_in_weekend_nights IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'stays_in_week_nights' AS column_name, 'null' AS issue, count(*) FILTER (WHERE stays_in_week_nights IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'adults' AS column_name, 'null' AS issue, count(*) FILTER (WHERE adults IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'children' AS column_name, 'null' AS issue, count(*) FILTER (WHERE children IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'babies' AS column_name, 'null' AS issue, count(*) FILTER (WHERE babies IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'country' AS column_name, 'null' AS issue, count(*) FILTER (WHERE country IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'market_segment' AS column_name, 'null' AS issue, count(*) FILTER (WHERE market_segment IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'distribution_channel' AS column_name, 'null' AS issue, count(*) FILTER (WHERE distribution_channel IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'is_repeated_guest' AS column_name, 'null' AS issue, count(*) FILTER (WHERE is_repeated_guest IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'previous_cancellations' AS column_name, 'null' AS issue, count(*) FILTER (WHERE previous_cancellations IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'previous_bookings_not_canceled' AS column_name, 'null' AS issue, count(*) FILTER (WHERE previous_bookings_not_canceled IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'reserved_room_type' AS column_name, 'null' AS issue, count(*) FILTER (WHERE reserved_room_type IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'assigned_room_type' AS column_name, 'null' AS issue, count(*) FILTER (WHERE assigned_room_type IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'booking_changes' AS column_name, 'null' AS issue, count(*) FILTER (WHERE booking_changes IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'deposit_type' AS column_name, 'null' AS issue, count(*) FILTER (WHERE deposit_type IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'agent' AS column_name, 'null' AS issue, count(*) FILTER (WHERE agent IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'company' AS column_name, 'null' AS issue, count(*) FILTER (WHERE company IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'customer_type' AS column_name, 'null' AS issue, count(*) FILTER (WHERE customer_type IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'adr' AS column_name, 'null' AS issue, count(*) FILTER (WHERE adr IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'required_car_parking_spaces' AS column_name, 'null' AS issue, count(*) FILTER (WHERE required_car_parking_spaces IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'total_of_special_requests' AS column_name, 'null' AS issue, count(*) FILTER (WHERE total_of_special_requests IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'reservation_status' AS column_name, 'null' AS issue, count(*) FILTER (WHERE reservation_status IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'reservation_status_date' AS column_name, 'null' AS issue, count(*) FILTER (WHERE reservation_status_date IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'extract_file' AS column_name, 'null_text' AS issue, count(*) FILTER (WHERE upper(trim(extract_file)) = 'NULL') AS row_count FROM bookings
UNION ALL
SELECT 'extract_file' AS column_name, 'empty' AS issue, count(*) FILTER (WHERE trim(extract_file) = '') AS row_count FROM bookings
UNION ALL
SELECT 'hotel' AS column_name, 'null_text' AS issue, count(*) FILTER (WHERE upper(trim(hotel)) = 'NULL') AS row_count FROM bookings
UNION ALL
SELECT 'hotel' AS column_name, 'empty' AS issue, count(*) FILTER (WHERE trim(hotel) = '') AS row_count FROM bookings
UNION ALL
SELECT 'arrival_date_month' AS column_name, 'null_text' AS issue, count(*) FILTER (WHERE upper(trim(arrival_date_month)) = 'NULL') AS row_count FROM bookings
UNION ALL
SELECT 'arrival_date_month' AS column_name, 'empty' AS issue, count(*) FILTER (WHERE trim(arrival_date_month) = '') AS row_count FROM bookings
UNION ALL
SELECT 'children' AS column_name, 'null_text' AS issue, count(*) FILTER (WHERE upper(trim(children)) = 'NULL') AS row_count FROM bookings
UNION ALL
SELECT 'children' AS column_name, 'empty' AS issue, count(*) FILTER (WHERE trim(children) = '') AS row_count FROM bookings
UNION ALL
SELECT 'country' AS column_name, 'null_text' AS issue, count(*) FILTER (WHERE upper(trim(country)) = 'NULL') AS row_count FROM bookings
UNION ALL
SELECT 'country' AS column_name, 'empty' AS issue, count(*) FILTER (WHERE trim(country) = '') AS row_count FROM bookings
UNION ALL
SELECT 'market_segment' AS column_name, 'null_text' AS issue, count(*) FILTER (WHERE upper(trim(market_segment)) = 'NULL') AS row_count FROM bookings
UNION ALL
SELECT 'market_segment' AS column_name, 'empty' AS issue, count(*) FILTER (WHERE trim(market_segment) = '') AS row_count FROM bookings
UNION ALL
SELECT 'distribution_channel' AS column_name, 'null_text' AS issue, count(*) FILTER (WHERE upper(trim(distribution_channel)) = 'NULL') AS row_count FROM bookings
UNION ALL
SELECT 'distribution_channel' AS column_name, 'empty' AS issue, count(*) FILTER (WHERE trim(distribution_channel) = '') AS row_count FROM bookings
UNION ALL
SELECT 'reserved_room_type' AS column_name, 'null_text' AS issue, count(*) FILTER (WHERE upper(trim(reserved_room_type)) = 'NULL') AS row_count FROM bookings
UNION ALL
SELECT 'reserved_room_type' AS column_name, 'empty' AS issue, count(*) FILTER (WHERE trim(reserved_room_type) = '') AS row_count FROM bookings
UNION ALL
SELECT 'assigned_room_type' AS column_name, 'null_text' AS issue, count(*) FILTER (WHERE upper(trim(assigned_room_type)) = 'NULL') AS row_count FROM bookings
UNION ALL
SELECT 'assigned_room_type' AS column_name, 'empty' AS issue, count(*) FILTER (WHERE trim(assigned_room_type) = '') AS row_count FROM bookings
UNION ALL
SELECT 'deposit_type' AS column_name, 'null_text' AS issue, count(*) FILTER (WHERE upper(trim(deposit_type)) = 'NULL') AS row_count FROM bookings
UNION ALL
SELECT 'deposit_type' AS column_name, 'empty' AS issue, count(*) FILTER (WHERE trim(deposit_type) = '') AS row_count FROM bookings
UNION ALL
SELECT 'agent' AS column_name, 'null_text' AS issue, count(*) FILTER (WHERE upper(trim(agent)) = 'NULL') AS row_count FROM bookings
UNION ALL
SELECT 'agent' AS column_name, 'empty' AS issue, count(*) FILTER (WHERE trim(agent) = '') AS row_count FROM bookings
UNION ALL
SELECT 'company' AS column_name, 'null_text' AS issue, count(*) FILTER (WHERE upper(trim(company)) = 'NULL') AS row_count FROM bookings
UNION ALL
SELECT 'company' AS column_name, 'empty' AS issue, count(*) FILTER (WHERE trim(company) = '') AS row_count FROM bookings
UNION ALL
SELECT 'customer_type' AS column_name, 'null_text' AS issue, count(*) FILTER (WHERE upper(trim(customer_type)) = 'NULL') AS row_count FROM bookings
UNION ALL
SELECT 'customer_type' AS column_name, 'empty' AS issue, count(*) FILTER (WHERE trim(customer_type) = '') AS row_count FROM bookings
UNION ALL
SELECT 'reservation_status' AS column_name, 'null_text' AS issue, count(*) FILTER (WHERE upper(trim(reservation_status)) = 'NULL') AS row_count FROM bookings
UNION ALL
SELECT 'reservation_status' AS column_name, 'empty' AS issue, count(*) FILTER (WHERE trim(reservation_status) = '') AS row_count FROM bookings
UNION ALL
SELECT 'children' AS column_name, 'not_integer' AS issue, count(*) FILTER (WHERE children IS NOT NULL AND NOT regexp_full_match(trim(children), '[0-9]+')) AS row_count FROM bookings
UNION ALL
SELECT 'arrival_date_month' AS column_name, 'unknown_month' AS issue, count(*) FILTER (WHERE arrival_date_month IS NOT NULL AND (CASE lower(trim(arrival_date_month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'arrival_date' AS column_name, 'impossible_date' AS issue, count(*) FILTER (WHERE arrival_date_year IS NOT NULL AND (CASE lower(trim(arrival_date_month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END) IS NOT NULL AND arrival_date_day_of_month IS NOT NULL AND try(make_date(arrival_date_year, CASE lower(trim(arrival_date_month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END, arrival_date_day_of_month)) IS NULL) AS row_count FROM bookings
UNION ALL
SELECT 'country' AS column_name, 'too_long' AS issue, count(*) FILTER (WHERE length(country) > 5) AS row_count FROM bookings
UNION ALL
SELECT 'reserved_room_type' AS column_name, 'too_long' AS issue, count(*) FILTER (WHERE length(reserved_room_type) > 10) AS row_count FROM bookings
UNION ALL
SELECT 'assigned_room_type' AS column_name, 'too_long' AS issue, count(*) FILTER (WHERE length(assigned_room_type) > 10) AS row_count FROM bookings
UNION ALL
SELECT 'hotel' AS column_name, 'too_long' AS issue, count(*) FILTER (WHERE length(hotel) > 50) AS row_count FROM bookings
UNION ALL
SELECT 'market_segment' AS column_name, 'too_long' AS issue, count(*) FILTER (WHERE length(market_segment) > 50) AS row_count FROM bookings
UNION ALL
SELECT 'distribution_channel' AS column_name, 'too_long' AS issue, count(*) FILTER (WHERE length(distribution_channel) > 50) AS row_count FROM bookings
UNION ALL
SELECT 'deposit_type' AS column_name, 'too_long' AS issue, count(*) FILTER (WHERE length(deposit_type) > 50) AS row_count FROM bookings
UNION ALL
SELECT 'customer_type' AS column_name, 'too_long' AS issue, count(*) FILTER (WHERE length(customer_type) > 50) AS row_count FROM bookings
UNION ALL
SELECT 'reservation_status' AS column_name, 'too_long' AS issue, count(*) FILTER (WHERE length(reservation_status) > 50) AS row_count FROM bookings
) t WHERE row_count > 0
