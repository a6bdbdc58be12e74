-- Attribute combinations of at least 1% of the lines that cancel at least 1.5 times as often as all lines.
-- A bit mask chooses the attributes; rare values are dropped beforehand, as no common combination has them.
WITH lines AS (
    SELECT is_canceled,
           lower(rtrim(hotel)) AS hotel,
           lower(rtrim(market_segment)) AS market_segment,
           lower(rtrim(distribution_channel)) AS distribution_channel,
           lower(rtrim(deposit_type)) AS deposit_type,
           lower(rtrim(customer_type)) AS customer_type,
           lower(rtrim(reserved_room_type)) AS reserved_room_type,
           lower(rtrim(country)) AS country,
           CASE WHEN upper(trim(agent)) <> 'NULL' THEN lower(rtrim(agent)) END AS agent,
           is_repeated_guest,
           CASE WHEN lead_time >= 366 THEN 'over 365' WHEN lead_time >= 181 THEN '181-365'
                WHEN lead_time >= 91 THEN '91-180' WHEN lead_time >= 31 THEN '31-90'
                WHEN lead_time >= 0 THEN '0-30' END AS lead_time_band
    FROM (SELECT * FROM bookings QUALIFY row_number() OVER (PARTITION BY extract_file, source_line) = 1)
    WHERE is_canceled IS NOT NULL
), overall AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE is_canceled = 1) AS c FROM lines
), frequent AS (
    SELECT is_canceled,
           CASE WHEN 100 * count(*) OVER (PARTITION BY hotel) >= n THEN hotel END AS hotel,
           CASE WHEN 100 * count(*) OVER (PARTITION BY market_segment) >= n THEN market_segment END AS market_segment,
           CASE WHEN 100 * count(*) OVER (PARTITION BY distribution_channel) >= n THEN distribution_channel END AS distribution_channel,
           CASE WHEN 100 * count(*) OVER (PARTITION BY deposit_type) >= n THEN deposit_type END AS deposit_type,
           CASE WHEN 100 * count(*) OVER (PARTITION BY customer_type) >= n THEN customer_type END AS customer_type,
           CASE WHEN 100 * count(*) OVER (PARTITION BY reserved_room_type) >= n THEN reserved_room_type END AS reserved_room_type,
           CASE WHEN 100 * count(*) OVER (PARTITION BY country) >= n THEN country END AS country,
           CASE WHEN 100 * count(*) OVER (PARTITION BY agent) >= n THEN agent END AS agent,
           CASE WHEN 100 * count(*) OVER (PARTITION BY is_repeated_guest) >= n THEN is_repeated_guest END AS is_repeated_guest,
           CASE WHEN 100 * count(*) OVER (PARTITION BY lead_time_band) >= n THEN lead_time_band END AS lead_time_band
    FROM lines, overall
), chosen AS (
    SELECT is_canceled, mask,
           CASE WHEN mask & 1 > 0 THEN hotel END AS hotel,
           CASE WHEN mask & 2 > 0 THEN market_segment END AS market_segment,
           CASE WHEN mask & 4 > 0 THEN distribution_channel END AS distribution_channel,
           CASE WHEN mask & 8 > 0 THEN deposit_type END AS deposit_type,
           CASE WHEN mask & 16 > 0 THEN customer_type END AS customer_type,
           CASE WHEN mask & 32 > 0 THEN reserved_room_type END AS reserved_room_type,
           CASE WHEN mask & 64 > 0 THEN country END AS country,
           CASE WHEN mask & 128 > 0 THEN agent END AS agent,
           CASE WHEN mask & 256 > 0 THEN is_repeated_guest END AS is_repeated_guest,
           CASE WHEN mask & 512 > 0 THEN lead_time_band END AS lead_time_band
    FROM frequent, (SELECT unnest(range(1024)) AS mask)
    WHERE (mask & 1 = 0 OR hotel IS NOT NULL)
      AND (mask & 2 = 0 OR market_segment IS NOT NULL)
      AND (mask & 4 = 0 OR distribution_channel IS NOT NULL)
      AND (mask & 8 = 0 OR deposit_type IS NOT NULL)
      AND (mask & 16 = 0 OR customer_type IS NOT NULL)
      AND (mask & 32 = 0 OR reserved_room_type IS NOT NULL)
      AND (mask & 64 = 0 OR country IS NOT NULL)
      AND (mask & 128 = 0 OR agent IS NOT NULL)
      AND (mask & 256 = 0 OR is_repeated_guest IS NOT NULL)
      AND (mask & 512 = 0 OR lead_time_band IS NOT NULL)
), common AS (
    SELECT * EXCLUDE (is_canceled), count(*) AS lines, count(*) FILTER (WHERE is_canceled = 1) AS cancellations
    FROM chosen GROUP BY ALL HAVING 100 * count(*) >= (SELECT n FROM overall)
), keyed AS (
    SELECT *, [hotel, market_segment, distribution_channel, deposit_type, customer_type, reserved_room_type, country, agent, CAST(is_repeated_guest AS VARCHAR), lead_time_band] AS pattern
    FROM common
), simpler AS (
    SELECT p.pattern, max(s.cancellations / s.lines) AS simpler_rate
    FROM (SELECT pattern, mask, unnest(range(10)) AS i FROM keyed) p
    JOIN keyed s ON s.mask = p.mask - (1 << p.i)
     AND to_json(s.pattern) = to_json(list_concat(p.pattern[:p.i], [NULL], p.pattern[p.i + 2:]))
    WHERE p.mask & (1 << p.i) > 0
    GROUP BY p.pattern
)
SELECT hotel, market_segment, distribution_channel, deposit_type, customer_type,
       reserved_room_type, country, agent, is_repeated_guest, lead_time_band,
       lines, cancellations, cancellations / lines AS cancellation_rate, simpler_rate
FROM keyed JOIN simpler USING (pattern), overall
WHERE 2 * cancellations * overall.n >= 3 * lines * overall.c
