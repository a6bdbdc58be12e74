-- The 20 facts with the smallest booking_id.
SELECT * FROM dw_fact_booking ORDER BY booking_id LIMIT 20
