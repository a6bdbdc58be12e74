-- Seven relationship questions, each grouped by attributes of the rows a booking refers to.
WITH answers AS (
  (SELECT 'top_guests' AS question, f.guest_id, NULL::INT AS year, NULL::INT AS month_number, NULL AS month_name,
          NULL AS hotel_type, NULL AS market_segment, NULL AS reserved_room_type, count(*)::DOUBLE AS answer
   FROM dw_fact_booking f JOIN dw_dim_guest USING (guest_id)
   GROUP BY f.guest_id ORDER BY count(*) DESC, f.guest_id LIMIT 5)
  UNION ALL
  SELECT 'monthly_bookings', NULL, year, month_number, min(rtrim(month_name)), NULL, NULL, NULL, count(*)
  FROM dw_fact_booking JOIN dw_dim_date USING (date_id) GROUP BY year, month_number, lower(rtrim(month_name))
  UNION ALL
  SELECT 'hotel_cancellations', NULL, NULL, NULL, NULL, min(rtrim(hotel_type)), NULL, NULL, sum(is_canceled)
  FROM dw_fact_booking JOIN dw_dim_hotel USING (hotel_id) GROUP BY lower(rtrim(hotel_type))
  UNION ALL
  SELECT 'monthly_adr', NULL, NULL, month_number, min(rtrim(month_name)), NULL, NULL, NULL, avg(adr)
  FROM dw_fact_booking JOIN dw_dim_date USING (date_id) GROUP BY month_number, lower(rtrim(month_name))
  UNION ALL
  SELECT 'segment_bookings', NULL, NULL, NULL, NULL, NULL, min(rtrim(market_segment)), NULL, count(*)
  FROM dw_fact_booking JOIN dw_dim_market_segment USING (market_segment_id) GROUP BY lower(rtrim(market_segment))
  UNION ALL
  SELECT 'room_bookings', NULL, NULL, NULL, NULL, NULL, NULL, min(rtrim(reserved_room_type)), count(*)
  FROM dw_fact_booking JOIN dw_dim_room USING (room_id) GROUP BY lower(rtrim(reserved_room_type))
  UNION ALL
  SELECT 'guest_hotel_segments', f.guest_id, NULL, NULL, NULL, min(rtrim(hotel_type)), min(rtrim(market_segment)), NULL,
         count(*)
  FROM dw_fact_booking f JOIN dw_dim_guest USING (guest_id) JOIN dw_dim_hotel USING (hotel_id)
  JOIN dw_dim_market_segment USING (market_segment_id)
  GROUP BY f.guest_id, lower(rtrim(hotel_type)), lower(rtrim(market_segment)))
SELECT * FROM answers
