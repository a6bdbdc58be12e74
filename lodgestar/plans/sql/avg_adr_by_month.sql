-- Mean daily rate per month name over all years, in calendar order.
SELECT min(rtrim(d.month_name)) AS month_name, avg(f.adr) AS avg_adr
FROM dw_fact_booking f JOIN dw_dim_date d ON f.date_id = d.date_id
GROUP BY d.month_number, lower(rtrim(d.month_name))
ORDER BY d.month_number NULLS FIRST
