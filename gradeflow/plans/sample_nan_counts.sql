-- NaN and null counts of every column of the measurement table.
SELECT 'sample_id' AS column_name, 1 AS ordinal, CAST(0 AS BIGINT) AS nan_count, CAST(count_if(sample_id IS NULL) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'winery_id' AS column_name, 2 AS ordinal, CAST(0 AS BIGINT) AS nan_count, CAST(count_if(winery_id IS NULL) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'color' AS column_name, 3 AS ordinal, CAST(0 AS BIGINT) AS nan_count, CAST(count_if(color IS NULL) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'fold' AS column_name, 4 AS ordinal, CAST(0 AS BIGINT) AS nan_count, CAST(count_if(fold IS NULL) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'measured_at' AS column_name, 5 AS ordinal, CAST(0 AS BIGINT) AS nan_count, CAST(count_if(measured_at IS NULL) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'received_at' AS column_name, 6 AS ordinal, CAST(0 AS BIGINT) AS nan_count, CAST(count_if(received_at IS NULL) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'fixed_acidity' AS column_name, 7 AS ordinal, CAST(count_if(isnan(CAST(CAST(fixed_acidity AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nan_count, CAST(count_if(fixed_acidity IS NULL) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'volatile_acidity' AS column_name, 8 AS ordinal, CAST(count_if(isnan(CAST(CAST(volatile_acidity AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nan_count, CAST(count_if(volatile_acidity IS NULL) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'citric_acid' AS column_name, 9 AS ordinal, CAST(count_if(isnan(CAST(CAST(citric_acid AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nan_count, CAST(count_if(citric_acid IS NULL) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'residual_sugar' AS column_name, 10 AS ordinal, CAST(count_if(isnan(CAST(CAST(residual_sugar AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nan_count, CAST(count_if(residual_sugar IS NULL) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'chlorides' AS column_name, 11 AS ordinal, CAST(count_if(isnan(CAST(CAST(chlorides AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nan_count, CAST(count_if(chlorides IS NULL) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'free_sulfur_dioxide' AS column_name, 12 AS ordinal, CAST(count_if(isnan(CAST(CAST(free_sulfur_dioxide AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nan_count, CAST(count_if(free_sulfur_dioxide IS NULL) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'total_sulfur_dioxide' AS column_name, 13 AS ordinal, CAST(count_if(isnan(CAST(CAST(total_sulfur_dioxide AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nan_count, CAST(count_if(total_sulfur_dioxide IS NULL) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'density' AS column_name, 14 AS ordinal, CAST(count_if(isnan(CAST(CAST(density AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nan_count, CAST(count_if(density IS NULL) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'ph' AS column_name, 15 AS ordinal, CAST(count_if(isnan(CAST(CAST(ph AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nan_count, CAST(count_if(ph IS NULL) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'sulphates' AS column_name, 16 AS ordinal, CAST(count_if(isnan(CAST(CAST(sulphates AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nan_count, CAST(count_if(sulphates IS NULL) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'alcohol' AS column_name, 17 AS ordinal, CAST(count_if(isnan(CAST(CAST(alcohol AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nan_count, CAST(count_if(alcohol IS NULL) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'cork_quality' AS column_name, 18 AS ordinal, CAST(0 AS BIGINT) AS nan_count, CAST(count_if(cork_quality IS NULL) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'lab_note' AS column_name, 19 AS ordinal, CAST(0 AS BIGINT) AS nan_count, CAST(count_if(lab_note IS NULL) AS BIGINT) AS null_count FROM wine_samples
UNION ALL
SELECT 'quality' AS column_name, 20 AS ordinal, CAST(0 AS BIGINT) AS nan_count, CAST(count_if(quality IS NULL) AS BIGINT) AS null_count FROM wine_samples
