-- Per fold and measurement: rows, nulls, NaNs, and mean, deviation, min and max of the remaining values.
SELECT fold, 'fixed_acidity' AS feature, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(fixed_acidity IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(CAST(CAST(fixed_acidity AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans,
       avg(CASE WHEN fixed_acidity IS NOT NULL AND NOT isnan(CAST(CAST(fixed_acidity AS VARCHAR) AS DOUBLE)) THEN fixed_acidity END) AS mean, stddev_samp(CASE WHEN fixed_acidity IS NOT NULL AND NOT isnan(CAST(CAST(fixed_acidity AS VARCHAR) AS DOUBLE)) THEN fixed_acidity END) AS stddev, min(CASE WHEN fixed_acidity IS NOT NULL AND NOT isnan(CAST(CAST(fixed_acidity AS VARCHAR) AS DOUBLE)) THEN fixed_acidity END) AS min, max(CASE WHEN fixed_acidity IS NOT NULL AND NOT isnan(CAST(CAST(fixed_acidity AS VARCHAR) AS DOUBLE)) THEN fixed_acidity END) AS max
FROM wine_samples GROUP BY fold
UNION ALL
SELECT fold, 'volatile_acidity' AS feature, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(volatile_acidity IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(CAST(CAST(volatile_acidity AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans,
       avg(CASE WHEN volatile_acidity IS NOT NULL AND NOT isnan(CAST(CAST(volatile_acidity AS VARCHAR) AS DOUBLE)) THEN volatile_acidity END) AS mean, stddev_samp(CASE WHEN volatile_acidity IS NOT NULL AND NOT isnan(CAST(CAST(volatile_acidity AS VARCHAR) AS DOUBLE)) THEN volatile_acidity END) AS stddev, min(CASE WHEN volatile_acidity IS NOT NULL AND NOT isnan(CAST(CAST(volatile_acidity AS VARCHAR) AS DOUBLE)) THEN volatile_acidity END) AS min, max(CASE WHEN volatile_acidity IS NOT NULL AND NOT isnan(CAST(CAST(volatile_acidity AS VARCHAR) AS DOUBLE)) THEN volatile_acidity END) AS max
FROM wine_samples GROUP BY fold
UNION ALL
SELECT fold, 'citric_acid' AS feature, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(citric_acid IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(CAST(CAST(citric_acid AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans,
       avg(CASE WHEN citric_acid IS NOT NULL AND NOT isnan(CAST(CAST(citric_acid AS VARCHAR) AS DOUBLE)) THEN citric_acid END) AS mean, stddev_samp(CASE WHEN citric_acid IS NOT NULL AND NOT isnan(CAST(CAST(citric_acid AS VARCHAR) AS DOUBLE)) THEN citric_acid END) AS stddev, min(CASE WHEN citric_acid IS NOT NULL AND NOT isnan(CAST(CAST(citric_acid AS VARCHAR) AS DOUBLE)) THEN citric_acid END) AS min, max(CASE WHEN citric_acid IS NOT NULL AND NOT isnan(CAST(CAST(citric_acid AS VARCHAR) AS DOUBLE)) THEN citric_acid END) AS max
FROM wine_samples GROUP BY fold
UNION ALL
SELECT fold, 'residual_sugar' AS feature, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(residual_sugar IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(CAST(CAST(residual_sugar AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans,
       avg(CASE WHEN residual_sugar IS NOT NULL AND NOT isnan(CAST(CAST(residual_sugar AS VARCHAR) AS DOUBLE)) THEN residual_sugar END) AS mean, stddev_samp(CASE WHEN residual_sugar IS NOT NULL AND NOT isnan(CAST(CAST(residual_sugar AS VARCHAR) AS DOUBLE)) THEN residual_sugar END) AS stddev, min(CASE WHEN residual_sugar IS NOT NULL AND NOT isnan(CAST(CAST(residual_sugar AS VARCHAR) AS DOUBLE)) THEN residual_sugar END) AS min, max(CASE WHEN residual_sugar IS NOT NULL AND NOT isnan(CAST(CAST(residual_sugar AS VARCHAR) AS DOUBLE)) THEN residual_sugar END) AS max
FROM wine_samples GROUP BY fold
UNION ALL
SELECT fold, 'chlorides' AS feature, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(chlorides IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(CAST(CAST(chlorides AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans,
       avg(CASE WHEN chlorides IS NOT NULL AND NOT isnan(CAST(CAST(chlorides AS VARCHAR) AS DOUBLE)) THEN chlorides END) AS mean, stddev_samp(CASE WHEN chlorides IS NOT NULL AND NOT isnan(CAST(CAST(chlorides AS VARCHAR) AS DOUBLE)) THEN chlorides END) AS stddev, min(CASE WHEN chlorides IS NOT NULL AND NOT isnan(CAST(CAST(chlorides AS VARCHAR) AS DOUBLE)) THEN chlorides END) AS min, max(CASE WHEN chlorides IS NOT NULL AND NOT isnan(CAST(CAST(chlorides AS VARCHAR) AS DOUBLE)) THEN chlorides END) AS max
FROM wine_samples GROUP BY fold
UNION ALL
SELECT fold, 'free_sulfur_dioxide' AS feature, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(free_sulfur_dioxide IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(CAST(CAST(free_sulfur_dioxide AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans,
       avg(CASE WHEN free_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(free_sulfur_dioxide AS VARCHAR) AS DOUBLE)) THEN free_sulfur_dioxide END) AS mean, stddev_samp(CASE WHEN free_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(free_sulfur_dioxide AS VARCHAR) AS DOUBLE)) THEN free_sulfur_dioxide END) AS stddev, min(CASE WHEN free_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(free_sulfur_dioxide AS VARCHAR) AS DOUBLE)) THEN free_sulfur_dioxide END) AS min, max(CASE WHEN free_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(free_sulfur_dioxide AS VARCHAR) AS DOUBLE)) THEN free_sulfur_dioxide END) AS max
FROM wine_samples GROUP BY fold
UNION ALL
SELECT fold, 'total_sulfur_dioxide' AS feature, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(total_sulfur_dioxide IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(CAST(CAST(total_sulfur_dioxide AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans,
       avg(CASE WHEN total_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(total_sulfur_dioxide AS VARCHAR) AS DOUBLE)) THEN total_sulfur_dioxide END) AS mean, stddev_samp(CASE WHEN total_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(total_sulfur_dioxide AS VARCHAR) AS DOUBLE)) THEN total_sulfur_dioxide END) AS stddev, min(CASE WHEN total_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(total_sulfur_dioxide AS VARCHAR) AS DOUBLE)) THEN total_sulfur_dioxide END) AS min, max(CASE WHEN total_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(total_sulfur_dioxide AS VARCHAR) AS DOUBLE)) THEN total_sulfur_dioxide END) AS max
FROM wine_samples GROUP BY fold
UNION ALL
SELECT fold, 'density' AS feature, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(density IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(CAST(CAST(density AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans,
       avg(CASE WHEN density IS NOT NULL AND NOT isnan(CAST(CAST(density AS VARCHAR) AS DOUBLE)) THEN density END) AS mean, stddev_samp(CASE WHEN density IS NOT NULL AND NOT isnan(CAST(CAST(density AS VARCHAR) AS DOUBLE)) THEN density END) AS stddev, min(CASE WHEN density IS NOT NULL AND NOT isnan(CAST(CAST(density AS VARCHAR) AS DOUBLE)) THEN density END) AS min, max(CASE WHEN density IS NOT NULL AND NOT isnan(CAST(CAST(density AS VARCHAR) AS DOUBLE)) THEN density END) AS max
FROM wine_samples GROUP BY fold
UNION ALL
SELECT fold, 'ph' AS feature, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(ph IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(CAST(CAST(ph AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans,
       avg(CASE WHEN ph IS NOT NULL AND NOT isnan(CAST(CAST(ph AS VARCHAR) AS DOUBLE)) THEN ph END) AS mean, stddev_samp(CASE WHEN ph IS NOT NULL AND NOT isnan(CAST(CAST(ph AS VARCHAR) AS DOUBLE)) THEN ph END) AS stddev, min(CASE WHEN ph IS NOT NULL AND NOT isnan(CAST(CAST(ph AS VARCHAR) AS DOUBLE)) THEN ph END) AS min, max(CASE WHEN ph IS NOT NULL AND NOT isnan(CAST(CAST(ph AS VARCHAR) AS DOUBLE)) THEN ph END) AS max
FROM wine_samples GROUP BY fold
UNION ALL
SELECT fold, 'sulphates' AS feature, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(sulphates IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(CAST(CAST(sulphates AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans,
       avg(CASE WHEN sulphates IS NOT NULL AND NOT isnan(CAST(CAST(sulphates AS VARCHAR) AS DOUBLE)) THEN sulphates END) AS mean, stddev_samp(CASE WHEN sulphates IS NOT NULL AND NOT isnan(CAST(CAST(sulphates AS VARCHAR) AS DOUBLE)) THEN sulphates END) AS stddev, min(CASE WHEN sulphates IS NOT NULL AND NOT isnan(CAST(CAST(sulphates AS VARCHAR) AS DOUBLE)) THEN sulphates END) AS min, max(CASE WHEN sulphates IS NOT NULL AND NOT isnan(CAST(CAST(sulphates AS VARCHAR) AS DOUBLE)) THEN sulphates END) AS max
FROM wine_samples GROUP BY fold
UNION ALL
SELECT fold, 'alcohol' AS feature, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(alcohol IS NULL) AS BIGINT) AS nulls, CAST(count_if(isnan(CAST(CAST(alcohol AS VARCHAR) AS DOUBLE))) AS BIGINT) AS nans,
       avg(CASE WHEN alcohol IS NOT NULL AND NOT isnan(CAST(CAST(alcohol AS VARCHAR) AS DOUBLE)) THEN alcohol END) AS mean, stddev_samp(CASE WHEN alcohol IS NOT NULL AND NOT isnan(CAST(CAST(alcohol AS VARCHAR) AS DOUBLE)) THEN alcohol END) AS stddev, min(CASE WHEN alcohol IS NOT NULL AND NOT isnan(CAST(CAST(alcohol AS VARCHAR) AS DOUBLE)) THEN alcohol END) AS min, max(CASE WHEN alcohol IS NOT NULL AND NOT isnan(CAST(CAST(alcohol AS VARCHAR) AS DOUBLE)) THEN alcohol END) AS max
FROM wine_samples GROUP BY fold
