-- Distinct usable test samples that agree with a training sample within lab tolerance.
WITH usable AS (SELECT DISTINCT ON (sample_id) * FROM wine_samples WHERE quality IS NOT NULL AND quality BETWEEN 0 AND 99 AND fixed_acidity IS NOT NULL AND NOT isnan(CAST(CAST(fixed_acidity AS VARCHAR) AS DOUBLE)) AND volatile_acidity IS NOT NULL AND NOT isnan(CAST(CAST(volatile_acidity AS VARCHAR) AS DOUBLE)) AND citric_acid IS NOT NULL AND NOT isnan(CAST(CAST(citric_acid AS VARCHAR) AS DOUBLE)) AND residual_sugar IS NOT NULL AND NOT isnan(CAST(CAST(residual_sugar AS VARCHAR) AS DOUBLE)) AND chlorides IS NOT NULL AND NOT isnan(CAST(CAST(chlorides AS VARCHAR) AS DOUBLE)) AND free_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(free_sulfur_dioxide AS VARCHAR) AS DOUBLE)) AND total_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(total_sulfur_dioxide AS VARCHAR) AS DOUBLE)) AND density IS NOT NULL AND NOT isnan(CAST(CAST(density AS VARCHAR) AS DOUBLE)) AND ph IS NOT NULL AND NOT isnan(CAST(CAST(ph AS VARCHAR) AS DOUBLE)) AND sulphates IS NOT NULL AND NOT isnan(CAST(CAST(sulphates AS VARCHAR) AS DOUBLE)) AND alcohol IS NOT NULL AND NOT isnan(CAST(CAST(alcohol AS VARCHAR) AS DOUBLE)))
SELECT a.sample_id, count(*) AS twins, min(b.sample_id) AS first_twin
FROM usable a
JOIN usable b
  ON round(abs(a.fixed_acidity - b.fixed_acidity), 6) <= 0.4 AND
     round(abs(a.volatile_acidity - b.volatile_acidity), 6) <= 0.04 AND
     round(abs(a.citric_acid - b.citric_acid), 6) <= 0.05 AND
     round(abs(a.residual_sugar - b.residual_sugar), 6) <= 0.5 AND
     round(abs(a.chlorides - b.chlorides), 6) <= 0.01 AND
     round(abs(a.free_sulfur_dioxide - b.free_sulfur_dioxide), 6) <= 5.0 AND
     round(abs(a.total_sulfur_dioxide - b.total_sulfur_dioxide), 6) <= 15.0 AND
     round(abs(a.density - b.density), 6) <= 0.001 AND
     round(abs(a.ph - b.ph), 6) <= 0.05 AND
     round(abs(a.sulphates - b.sulphates), 6) <= 0.05 AND
     round(abs(a.alcohol - b.alcohol), 6) <= 0.2
WHERE a.fold = 'test' AND b.fold = 'train'
GROUP BY a.sample_id
