-- Lab-error values per fold: pH not measured, failed density, sulfur dioxide in the wrong unit.
SELECT fold, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(ph = -1.0) AS BIGINT) AS ph_not_measured,
       CAST(count_if(density = 0.0) AS BIGINT) AS density_zero,
       CAST(count_if(total_sulfur_dioxide > 1000.0) AS BIGINT) AS sulfur_dioxide_wrong_unit
FROM wine_samples GROUP BY fold
