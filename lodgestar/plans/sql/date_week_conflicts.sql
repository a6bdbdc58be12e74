-- Arrival dates sent with two or more distinct week numbers.
WITH dated AS (
    SELECT try(make_date(arrival_date_year, CASE lower(trim(arrival_date_month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END, arrival_date_day_of_month)) AS full_date, arrival_date_week_number AS week FROM bookings
)
SELECT full_date,
       list_sort(list(DISTINCT week) FILTER (WHERE week IS NOT NULL)) AS week_numbers,
       count(*) AS row_count
FROM dated WHERE full_date IS NOT NULL
GROUP BY full_date
HAVING count(DISTINCT week) >= 2
