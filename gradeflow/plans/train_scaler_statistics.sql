-- Mean, sample deviation and scale of each measurement over usable train rows.
WITH train AS (SELECT * FROM wine_samples WHERE fold = 'train' AND quality IS NOT NULL AND quality BETWEEN 0 AND 99 AND fixed_acidity IS NOT NULL AND NOT isnan(CAST(CAST(fixed_acidity AS VARCHAR) AS DOUBLE)) AND volatile_acidity IS NOT NULL AND NOT isnan(CAST(CAST(volatile_acidity AS VARCHAR) AS DOUBLE)) AND citric_acid IS NOT NULL AND NOT isnan(CAST(CAST(citric_acid AS VARCHAR) AS DOUBLE)) AND residual_sugar IS NOT NULL AND NOT isnan(CAST(CAST(residual_sugar AS VARCHAR) AS DOUBLE)) AND chlorides IS NOT NULL AND NOT isnan(CAST(CAST(chlorides AS VARCHAR) AS DOUBLE)) AND free_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(free_sulfur_dioxide AS VARCHAR) AS DOUBLE)) AND total_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(total_sulfur_dioxide AS VARCHAR) AS DOUBLE)) AND density IS NOT NULL AND NOT isnan(CAST(CAST(density AS VARCHAR) AS DOUBLE)) AND ph IS NOT NULL AND NOT isnan(CAST(CAST(ph AS VARCHAR) AS DOUBLE)) AND sulphates IS NOT NULL AND NOT isnan(CAST(CAST(sulphates AS VARCHAR) AS DOUBLE)) AND alcohol IS NOT NULL AND NOT isnan(CAST(CAST(alcohol AS VARCHAR) AS DOUBLE))),
s AS (
SELECT 1 AS ordinal, 'fixed_acidity' AS feature, avg(fixed_acidity) AS mean, stddev_samp(fixed_acidity) AS stddev FROM train
UNION ALL SELECT 2 AS ordinal, 'volatile_acidity' AS feature, avg(volatile_acidity) AS mean, stddev_samp(volatile_acidity) AS stddev FROM train
UNION ALL SELECT 3 AS ordinal, 'citric_acid' AS feature, avg(citric_acid) AS mean, stddev_samp(citric_acid) AS stddev FROM train
UNION ALL SELECT 4 AS ordinal, 'residual_sugar' AS feature, avg(residual_sugar) AS mean, stddev_samp(residual_sugar) AS stddev FROM train
UNION ALL SELECT 5 AS ordinal, 'chlorides' AS feature, avg(chlorides) AS mean, stddev_samp(chlorides) AS stddev FROM train
UNION ALL SELECT 6 AS ordinal, 'free_sulfur_dioxide' AS feature, avg(free_sulfur_dioxide) AS mean, stddev_samp(free_sulfur_dioxide) AS stddev FROM train
UNION ALL SELECT 7 AS ordinal, 'total_sulfur_dioxide' AS feature, avg(total_sulfur_dioxide) AS mean, stddev_samp(total_sulfur_dioxide) AS stddev FROM train
UNION ALL SELECT 8 AS ordinal, 'density' AS feature, avg(density) AS mean, stddev_samp(density) AS stddev FROM train
UNION ALL SELECT 9 AS ordinal, 'ph' AS feature, avg(ph) AS mean, stddev_samp(ph) AS stddev FROM train
UNION ALL SELECT 10 AS ordinal, 'sulphates' AS feature, avg(sulphates) AS mean, stddev_samp(sulphates) AS stddev FROM train
UNION ALL SELECT 11 AS ordinal, 'alcohol' AS feature, avg(alcohol) AS mean, stddev_samp(alcohol) AS stddev FROM train
)
SELECT ordinal, feature, mean, stddev,
       CASE WHEN stddev IS NULL OR stddev = 0 THEN 0.0 ELSE 1.0 / stddev END AS scale
FROM s
