SELECT min(rtrim(hotel_type)) AS hotel_type, night, count(*) AS occupied_rooms,
       CAST(sum(coalesce(total_guests, 0)) AS BIGINT) AS guests, sum(adr) AS room_revenue
FROM (SELECT h.hotel_type, f.total_guests, f.adr,
             d.full_date + CAST(unnest(range(f.total_stay_nights)) AS INTEGER) AS night
      FROM dw_fact_booking f
      JOIN dw_dim_hotel h USING (hotel_id)
      JOIN dw_dim_date d USING (date_id)
      WHERE f.is_canceled = 0 AND f.total_stay_nights > 0 AND d.full_date IS NOT NULL)
GROUP BY lower(rtrim(hotel_type)), night
