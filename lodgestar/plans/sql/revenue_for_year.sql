-- Monthly revenue of arrival year 2023.
SELECT d.year, d.month_number, min(CASE d.month_number WHEN 1 THEN 'January' WHEN 2 THEN 'February' WHEN 3 THEN 'March' WHEN 4 THEN 'April' WHEN 5 THEN 'May' WHEN 6 THEN 'June' WHEN 7 THEN 'July' WHEN 8 THEN 'August' WHEN 9 THEN 'September' WHEN 10 THEN 'October' WHEN 11 THEN 'November' WHEN 12 THEN 'December' END) AS month_name, sum(f.adr * f.total_stay_nights) AS total_revenue
FROM dw_fact_booking f JOIN dw_dim_date d ON f.date_id = d.date_id
WHERE d.year = 2023
GROUP BY d.year, d.month_number
ORDER BY d.month_number NULLS FIRST
