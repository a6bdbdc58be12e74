-- Bookings and cancellations per length of stay, every fact.
SELECT total_stay_nights, count(*) AS total_bookings,
       CAST(coalesce(sum(is_canceled), 0) AS BIGINT) AS total_cancellations
FROM dw_fact_booking
GROUP BY total_stay_nights
ORDER BY total_stay_nights NULLS FIRST
