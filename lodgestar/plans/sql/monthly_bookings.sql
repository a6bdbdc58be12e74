-- Bookings per year and month name (a leading space keeps a name apart).
SELECT d.year, min(rtrim(d.month_name)) AS month_name, count(*) AS total_bookings
FROM dw_fact_booking f JOIN dw_dim_date d ON f.date_id = d.date_id
GROUP BY d.year, d.month_number, lower(rtrim(d.month_name))
ORDER BY d.year NULLS FIRST, d.month_number NULLS FIRST
