-- Resent copies and late arrivals per fold.
WITH s AS (
  SELECT fold, sample_id, count(*) AS copies,
         count_if((epoch_us(received_at) - epoch_us(measured_at)) / 86400000000.0 > 5) AS late,
         max((epoch_us(received_at) - epoch_us(measured_at)) / 86400000000.0) AS delay
  FROM wine_samples GROUP BY fold, sample_id)
SELECT fold, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS samples,
       CAST(sum(copies) - count(*) AS BIGINT) AS resent_copies,
       CAST(sum(late) AS BIGINT) AS late_records, max(delay) AS max_delay_days
FROM s GROUP BY fold
