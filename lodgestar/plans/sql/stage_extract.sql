-- Typed staging: sentinels in agent and company to null, children as integer.
SELECT * REPLACE (
    CASE WHEN upper(trim(agent)) = 'NULL' THEN NULL ELSE agent END AS agent,
    CASE WHEN upper(trim(company)) = 'NULL' THEN NULL ELSE company END AS company,
    CASE WHEN regexp_full_match(trim(children), '[0-9]+') THEN CAST(trim(children) AS INTEGER) ELSE 0 END AS children)
FROM bookings
