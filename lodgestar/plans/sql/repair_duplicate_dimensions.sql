-- Each fact with the smallest key among equal rows of every dimension.
WITH dim_date AS (
  SELECT date_id, CASE WHEN full_date IS NULL THEN date_id ELSE min(date_id) OVER (PARTITION BY full_date, reservation_status_date) END AS survivor
  FROM dw_dim_date), dim_hotel AS (
  SELECT hotel_id, min(hotel_id) OVER (PARTITION BY lower(rtrim(hotel_type))) AS survivor
  FROM dw_dim_hotel), dim_guest AS (
  SELECT guest_id, min(guest_id) OVER (PARTITION BY lower(rtrim(coalesce(country, ''))), lower(rtrim(customer_type)), is_repeated_guest, previous_cancellations, previous_not_canceled, adults, children, babies) AS survivor
  FROM dw_dim_guest), dim_market_segment AS (
  SELECT market_segment_id, min(market_segment_id) OVER (PARTITION BY lower(rtrim(market_segment)), lower(rtrim(distribution_channel)), lower(rtrim(deposit_type))) AS survivor
  FROM dw_dim_market_segment), dim_room AS (
  SELECT room_id, min(room_id) OVER (PARTITION BY lower(rtrim(reserved_room_type)), lower(rtrim(assigned_room_type)), booking_changes) AS survivor
  FROM dw_dim_room), dim_stay AS (
  SELECT stay_id, min(stay_id) OVER (PARTITION BY week_nights, weekend_nights, total_nights, required_car_parking_spaces, total_special_requests) AS survivor
  FROM dw_dim_stay), dim_booking_status AS (
  SELECT booking_status_id, min(booking_status_id) OVER (PARTITION BY lower(rtrim(reservation_status)), cancellation_flag) AS survivor
  FROM dw_dim_booking_status)
SELECT f.booking_id, coalesce(dim_date.survivor, f.date_id) AS date_id,
       coalesce(dim_hotel.survivor, f.hotel_id) AS hotel_id,
       coalesce(dim_guest.survivor, f.guest_id) AS guest_id,
       coalesce(dim_market_segment.survivor, f.market_segment_id) AS market_segment_id,
       coalesce(dim_room.survivor, f.room_id) AS room_id,
       coalesce(dim_stay.survivor, f.stay_id) AS stay_id,
       coalesce(dim_booking_status.survivor, f.booking_status_id) AS booking_status_id
FROM dw_fact_booking f
LEFT JOIN dim_date ON f.date_id = dim_date.date_id
LEFT JOIN dim_hotel ON f.hotel_id = dim_hotel.hotel_id
LEFT JOIN dim_guest ON f.guest_id = dim_guest.guest_id
LEFT JOIN dim_market_segment ON f.market_segment_id = dim_market_segment.market_segment_id
LEFT JOIN dim_room ON f.room_id = dim_room.room_id
LEFT JOIN dim_stay ON f.stay_id = dim_stay.stay_id
LEFT JOIN dim_booking_status ON f.booking_status_id = dim_booking_status.booking_status_id
