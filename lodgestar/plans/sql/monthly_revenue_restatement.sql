-- Bookings and revenue per arrival month as known 0, 7, 30 and 90 days after month end, and in the end.
WITH lines AS (
    SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY extract_file, source_line) = 1
), dated AS (
    SELECT *, TRY_CAST(arrival_date_year || '-' || CASE lower(trim(arrival_date_month))
        WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4
        WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8
        WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12
        END || '-' || arrival_date_day_of_month AS DATE) AS arrival
    FROM lines
), landings AS (
    SELECT extract_file, min(landed_at) AT TIME ZONE 'UTC' AS landed_at FROM extract_deliveries GROUP BY extract_file
), used AS (
    SELECT date_trunc('month', arrival) AS month, landed_at,
           CAST(adr * (stays_in_week_nights + stays_in_weekend_nights) AS DECIMAL(24, 6)) AS amount
    FROM dated JOIN landings USING (extract_file)
    WHERE arrival IS NOT NULL AND reservation_status_date IS NOT NULL AND hotel IS NOT NULL
      AND market_segment IS NOT NULL AND distribution_channel IS NOT NULL AND deposit_type IS NOT NULL
      AND reserved_room_type IS NOT NULL AND assigned_room_type IS NOT NULL AND booking_changes IS NOT NULL
      AND stays_in_week_nights IS NOT NULL AND stays_in_weekend_nights IS NOT NULL
      AND required_car_parking_spaces IS NOT NULL AND total_of_special_requests IS NOT NULL
      AND reservation_status IS NOT NULL AND is_canceled IS NOT NULL AND customer_type IS NOT NULL
      AND is_repeated_guest IS NOT NULL AND previous_cancellations IS NOT NULL
      AND previous_bookings_not_canceled IS NOT NULL AND adults IS NOT NULL
), reports AS (
    SELECT *, landed_at < month + INTERVAL 1 MONTH + to_days(days_after) AS in_time
    FROM used, (SELECT unnest([0, 7, 30, 90]) AS days_after)
)
SELECT year(month) AS year, month(month) AS month_number, days_after, count(*) FILTER (WHERE in_time) AS bookings,
       CAST(sum(amount) FILTER (WHERE in_time) AS DOUBLE) AS total_revenue,
       count(*) AS final_bookings, CAST(sum(amount) AS DOUBLE) AS final_revenue
FROM reports GROUP BY ALL
