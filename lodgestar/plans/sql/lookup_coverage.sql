-- Extract rows against the hotel dimension: matches, misses, fan-out.
SELECT (SELECT count(*) FROM bookings) AS staging_rows,
       (SELECT count(*) FROM bookings b JOIN dw_dim_hotel h
          ON lower(rtrim(b.hotel)) = lower(rtrim(h.hotel_type))) AS matched_rows,
       (SELECT count(*) FROM bookings b WHERE NOT EXISTS (
          SELECT 1 FROM dw_dim_hotel h
          WHERE lower(rtrim(b.hotel)) = lower(rtrim(h.hotel_type)))) AS unmatched_rows
