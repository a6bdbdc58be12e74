-- Extract rows, repeated lines counted each time.
SELECT count(*) AS staging_rows FROM bookings
