-- Raw and train-scaled feature arrays of every usable row.
WITH u AS (SELECT * FROM wine_samples WHERE quality IS NOT NULL AND quality BETWEEN 0 AND 99 AND fixed_acidity IS NOT NULL AND NOT isnan(CAST(CAST(fixed_acidity AS VARCHAR) AS DOUBLE)) AND volatile_acidity IS NOT NULL AND NOT isnan(CAST(CAST(volatile_acidity AS VARCHAR) AS DOUBLE)) AND citric_acid IS NOT NULL AND NOT isnan(CAST(CAST(citric_acid AS VARCHAR) AS DOUBLE)) AND residual_sugar IS NOT NULL AND NOT isnan(CAST(CAST(residual_sugar AS VARCHAR) AS DOUBLE)) AND chlorides IS NOT NULL AND NOT isnan(CAST(CAST(chlorides AS VARCHAR) AS DOUBLE)) AND free_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(free_sulfur_dioxide AS VARCHAR) AS DOUBLE)) AND total_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(total_sulfur_dioxide AS VARCHAR) AS DOUBLE)) AND density IS NOT NULL AND NOT isnan(CAST(CAST(density AS VARCHAR) AS DOUBLE)) AND ph IS NOT NULL AND NOT isnan(CAST(CAST(ph AS VARCHAR) AS DOUBLE)) AND sulphates IS NOT NULL AND NOT isnan(CAST(CAST(sulphates AS VARCHAR) AS DOUBLE)) AND alcohol IS NOT NULL AND NOT isnan(CAST(CAST(alcohol AS VARCHAR) AS DOUBLE))),
d AS (SELECT stddev_samp(fixed_acidity) AS s_fixed_acidity, stddev_samp(volatile_acidity) AS s_volatile_acidity, stddev_samp(citric_acid) AS s_citric_acid, stddev_samp(residual_sugar) AS s_residual_sugar, stddev_samp(chlorides) AS s_chlorides, stddev_samp(free_sulfur_dioxide) AS s_free_sulfur_dioxide, stddev_samp(total_sulfur_dioxide) AS s_total_sulfur_dioxide, stddev_samp(density) AS s_density, stddev_samp(ph) AS s_ph, stddev_samp(sulphates) AS s_sulphates, stddev_samp(alcohol) AS s_alcohol FROM u WHERE fold = 'train')
SELECT u.sample_id, [u.fixed_acidity, u.volatile_acidity, u.citric_acid, u.residual_sugar, u.chlorides, u.free_sulfur_dioxide, u.total_sulfur_dioxide, u.density, u.ph, u.sulphates, u.alcohol] AS features, [CASE WHEN d.s_fixed_acidity IS NULL OR d.s_fixed_acidity = 0 THEN 0.0 ELSE u.fixed_acidity / d.s_fixed_acidity END, CASE WHEN d.s_volatile_acidity IS NULL OR d.s_volatile_acidity = 0 THEN 0.0 ELSE u.volatile_acidity / d.s_volatile_acidity END, CASE WHEN d.s_citric_acid IS NULL OR d.s_citric_acid = 0 THEN 0.0 ELSE u.citric_acid / d.s_citric_acid END, CASE WHEN d.s_residual_sugar IS NULL OR d.s_residual_sugar = 0 THEN 0.0 ELSE u.residual_sugar / d.s_residual_sugar END, CASE WHEN d.s_chlorides IS NULL OR d.s_chlorides = 0 THEN 0.0 ELSE u.chlorides / d.s_chlorides END, CASE WHEN d.s_free_sulfur_dioxide IS NULL OR d.s_free_sulfur_dioxide = 0 THEN 0.0 ELSE u.free_sulfur_dioxide / d.s_free_sulfur_dioxide END, CASE WHEN d.s_total_sulfur_dioxide IS NULL OR d.s_total_sulfur_dioxide = 0 THEN 0.0 ELSE u.total_sulfur_dioxide / d.s_total_sulfur_dioxide END, CASE WHEN d.s_density IS NULL OR d.s_density = 0 THEN 0.0 ELSE u.density / d.s_density END, CASE WHEN d.s_ph IS NULL OR d.s_ph = 0 THEN 0.0 ELSE u.ph / d.s_ph END, CASE WHEN d.s_sulphates IS NULL OR d.s_sulphates = 0 THEN 0.0 ELSE u.sulphates / d.s_sulphates END, CASE WHEN d.s_alcohol IS NULL OR d.s_alcohol = 0 THEN 0.0 ELSE u.alcohol / d.s_alcohol END] AS scaled
FROM u, d
