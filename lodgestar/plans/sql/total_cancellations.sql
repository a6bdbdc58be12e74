-- Sum of the cancellation flag over all facts.
SELECT CAST(sum(is_canceled) AS BIGINT) AS total_cancellations FROM dw_fact_booking
