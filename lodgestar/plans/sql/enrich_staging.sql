-- Every extract row with its arrival date, total nights and total guests.
SELECT extract_file, source_line, try(make_date(arrival_date_year, CASE lower(trim(arrival_date_month)) WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 WHEN 'november' THEN 11 WHEN 'december' THEN 12 END, arrival_date_day_of_month)) AS full_date_calc,
       CAST(coalesce(stays_in_week_nights, 0) + coalesce(stays_in_weekend_nights, 0) AS INTEGER)
           AS total_nights_calc,
       CAST(coalesce(adults, 0) + CASE WHEN regexp_full_match(trim(children), '[0-9]+') THEN CAST(trim(children) AS INTEGER) ELSE 0 END + coalesce(babies, 0) AS INTEGER) AS total_guests_calc
FROM bookings
