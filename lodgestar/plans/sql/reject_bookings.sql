-- Extract rows that cannot load, with the first failing reason.
SELECT extract_file, source_line, reason FROM (
    SELECT extract_file, source_line, CASE
        WHEN try(make_date(arrival_date_year, CASE lower(trim(arrival_date_month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END, arrival_date_day_of_month)) IS NULL THEN 'bad_arrival_date'
        WHEN reservation_status_date IS NULL THEN 'null_status_date'
        WHEN hotel IS NULL THEN 'null_hotel'
        WHEN market_segment IS NULL OR distribution_channel IS NULL OR deposit_type IS NULL THEN 'null_segment'
        WHEN reserved_room_type IS NULL OR assigned_room_type IS NULL OR booking_changes IS NULL THEN 'null_room'
        WHEN stays_in_week_nights IS NULL OR stays_in_weekend_nights IS NULL
             OR required_car_parking_spaces IS NULL OR total_of_special_requests IS NULL THEN 'null_stay'
        WHEN reservation_status IS NULL OR is_canceled IS NULL THEN 'null_status'
        WHEN customer_type IS NULL OR is_repeated_guest IS NULL OR previous_cancellations IS NULL
             OR previous_bookings_not_canceled IS NULL OR adults IS NULL THEN 'null_guest'
        END AS reason
    FROM bookings
) t WHERE reason IS NOT NULL
