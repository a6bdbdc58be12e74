-- Bookings, cancellations and rate per hotel type and lead-time band.
SELECT min(rtrim(h.hotel_type)) AS hotel_type,
       CASE WHEN f.lead_time >= 366 THEN 'over 365' WHEN f.lead_time >= 181 THEN '181-365'
            WHEN f.lead_time >= 91 THEN '91-180' WHEN f.lead_time >= 31 THEN '31-90'
            WHEN f.lead_time >= 0 THEN '0-30' END AS lead_time_band,
       count(*) AS total_bookings,
       CAST(coalesce(sum(f.is_canceled), 0) AS BIGINT) AS total_cancellations,
       CASE WHEN count(f.is_canceled) > 0
            THEN coalesce(sum(f.is_canceled), 0) / count(f.is_canceled) END AS cancellation_rate
FROM dw_fact_booking f JOIN dw_dim_hotel h ON f.hotel_id = h.hotel_id
GROUP BY lower(rtrim(h.hotel_type)), 2
