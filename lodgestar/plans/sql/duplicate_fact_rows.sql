-- Groups of facts identical except for booking_id.
SELECT date_id, hotel_id, guest_id, market_segment_id, room_id, stay_id, booking_status_id,
       is_canceled, lead_time, adr, total_stay_nights, total_guests,
       count(*) AS copies, min(booking_id) AS first_booking_id
FROM dw_fact_booking
GROUP BY ALL
HAVING count(*) >= 2
