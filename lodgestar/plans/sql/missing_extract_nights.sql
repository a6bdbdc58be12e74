WITH nights AS (
    SELECT DISTINCT substr(extract_file, 13, 4) AS source_system,
           CAST(try_strptime(substr(extract_file, 4, 8), '%Y%m%d') AS DATE) AS night
    FROM bookings
    WHERE regexp_full_match(extract_file, 'hb_[0-9]{8}_s[0-9]{3}\.csv')),
following AS (
    SELECT *, lead(night) OVER (PARTITION BY source_system ORDER BY night) AS next_night
    FROM nights WHERE night IS NOT NULL)
SELECT source_system, night + 1 AS first_missing, next_night - 1 AS last_missing,
       CAST(next_night - night - 1 AS INTEGER) AS nights
FROM following
WHERE next_night - night > 1
