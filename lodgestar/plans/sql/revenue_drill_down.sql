-- Yearly revenue rows, each followed by its monthly rows.
WITH months AS (
    SELECT d.year, d.month_number, sum(f.adr * f.total_stay_nights) AS revenue
    FROM dw_fact_booking f JOIN dw_dim_date d ON f.date_id = d.date_id
    GROUP BY d.year, d.month_number
)
SELECT level, year, month_number, total_revenue FROM (
    SELECT 'year' AS level, year, CAST(NULL AS INTEGER) AS month_number,
           sum(revenue) AS total_revenue, 0 AS o
    FROM months GROUP BY year
    UNION ALL
    SELECT 'month', year, month_number, revenue, 1 FROM months
) t
ORDER BY year NULLS FIRST, o, month_number NULLS FIRST
