-- Matches of every extract row in each dimension, and their product for a load that joins all seven.
WITH lines AS (
  SELECT row_number() OVER () AS line,
    lower(rtrim(hotel)) AS hotel_0,
    lower(rtrim(market_segment)) AS market_segment_0,
    lower(rtrim(distribution_channel)) AS market_segment_1,
    lower(rtrim(deposit_type)) AS market_segment_2,
    lower(rtrim(reserved_room_type)) AS room_0,
    lower(rtrim(assigned_room_type)) AS room_1,
    booking_changes AS room_2,
    stays_in_week_nights AS stay_0,
    stays_in_weekend_nights AS stay_1,
    stays_in_week_nights + stays_in_weekend_nights AS stay_2,
    required_car_parking_spaces AS stay_3,
    total_of_special_requests AS stay_4,
    lower(rtrim(reservation_status)) AS booking_status_0,
    is_canceled AS booking_status_1,
    lower(rtrim(coalesce(country, ''))) AS guest_0,
    lower(rtrim(customer_type)) AS guest_1,
    is_repeated_guest AS guest_2,
    previous_cancellations AS guest_3,
    previous_bookings_not_canceled AS guest_4,
    adults AS guest_5,
    CASE WHEN regexp_full_match(trim(children), '[0-9]+') THEN CAST(trim(children) AS INT) ELSE 0 END AS guest_6,
    coalesce(babies, 0) AS guest_7,
    try(make_date(arrival_date_year,
    CASE lower(trim(arrival_date_month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END,
    arrival_date_day_of_month)) AS date_0,
    reservation_status_date AS date_1
  FROM bookings),
date_rows AS (
  SELECT full_date AS a0, reservation_status_date AS a1, count(*) AS n
  FROM dw_dim_date GROUP BY ALL),
hotel_rows AS (
  SELECT lower(rtrim(hotel_type)) AS a0, count(*) AS n
  FROM dw_dim_hotel GROUP BY ALL),
guest_rows AS (
  SELECT lower(rtrim(coalesce(country, ''))) AS a0, lower(rtrim(customer_type)) AS a1, is_repeated_guest AS a2, previous_cancellations AS a3, previous_not_canceled AS a4, adults AS a5, children AS a6, babies AS a7, count(*) AS n
  FROM dw_dim_guest GROUP BY ALL),
market_segment_rows AS (
  SELECT lower(rtrim(market_segment)) AS a0, lower(rtrim(distribution_channel)) AS a1, lower(rtrim(deposit_type)) AS a2, count(*) AS n
  FROM dw_dim_market_segment GROUP BY ALL),
room_rows AS (
  SELECT lower(rtrim(reserved_room_type)) AS a0, lower(rtrim(assigned_room_type)) AS a1, booking_changes AS a2, count(*) AS n
  FROM dw_dim_room GROUP BY ALL),
stay_rows AS (
  SELECT week_nights AS a0, weekend_nights AS a1, total_nights AS a2, required_car_parking_spaces AS a3, total_special_requests AS a4, count(*) AS n
  FROM dw_dim_stay GROUP BY ALL),
booking_status_rows AS (
  SELECT lower(rtrim(reservation_status)) AS a0, cancellation_flag AS a1, count(*) AS n
  FROM dw_dim_booking_status GROUP BY ALL),
matches AS (
  SELECT coalesce(hotel_rows.n, 0) AS "hotel", coalesce(market_segment_rows.n, 0) AS "market_segment", coalesce(room_rows.n, 0) AS "room", coalesce(stay_rows.n, 0) AS "stay", coalesce(booking_status_rows.n, 0) AS "booking_status", coalesce(guest_rows.n, 0) AS "guest", coalesce(date_rows.n, 0) AS "date"
  FROM lines
  LEFT JOIN hotel_rows ON hotel_0 = hotel_rows.a0
  LEFT JOIN market_segment_rows ON market_segment_0 = market_segment_rows.a0 AND market_segment_1 = market_segment_rows.a1 AND market_segment_2 = market_segment_rows.a2
  LEFT JOIN room_rows ON room_0 = room_rows.a0 AND room_1 = room_rows.a1 AND room_2 = room_rows.a2
  LEFT JOIN stay_rows ON stay_0 = stay_rows.a0 AND stay_1 = stay_rows.a1 AND stay_2 = stay_rows.a2 AND stay_3 = stay_rows.a3 AND stay_4 = stay_rows.a4
  LEFT JOIN booking_status_rows ON booking_status_0 = booking_status_rows.a0 AND booking_status_1 = booking_status_rows.a1
  LEFT JOIN guest_rows ON guest_0 = guest_rows.a0 AND guest_1 = guest_rows.a1 AND guest_2 = guest_rows.a2 AND guest_3 = guest_rows.a3 AND guest_4 = guest_rows.a4 AND guest_5 = guest_rows.a5 AND guest_6 = guest_rows.a6 AND guest_7 = guest_rows.a7
  LEFT JOIN date_rows ON date_0 = date_rows.a0 AND date_1 = date_rows.a1),
counted AS (
  UNPIVOT (SELECT *, "hotel" * "market_segment" * "room" * "stay" * "booking_status" * "guest" * "date" AS "all" FROM matches)
  ON COLUMNS(*) INTO NAME lookup VALUE n)
SELECT lookup, CAST(sum(n) AS BIGINT) AS matched_rows, count(*) FILTER (n = 0) AS unmatched_rows,
       count(*) FILTER (n > 1) AS multiplied_rows, CAST(coalesce(sum(n - 1) FILTER (n > 1), 0) AS BIGINT) AS extra_rows
FROM counted GROUP BY lookup
