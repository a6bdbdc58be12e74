-- Guest countries holding at least 1% of extract rows (exact counts).
WITH counts AS (
    SELECT upper(trim(country)) AS country, count(*) AS n FROM bookings GROUP BY 1
), total AS (SELECT sum(n) AS t FROM counts)
SELECT country, CAST(n AS DOUBLE) AS approx_bookings
FROM counts, total
WHERE country IS NOT NULL AND country <> '' AND country <> 'NULL' AND n >= 0.01 * t
ORDER BY approx_bookings DESC
