-- Source lines delivered more than once.
SELECT extract_file, source_line, count(*) AS copies
FROM bookings GROUP BY extract_file, source_line HAVING count(*) >= 2
