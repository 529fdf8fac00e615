-- The most frequent usable test grade (ties to the smaller) and its share.
WITH g AS (SELECT quality, count(*) AS n FROM wine_samples WHERE fold = 'test' AND quality IS NOT NULL AND quality BETWEEN 0 AND 99 AND fixed_acidity IS NOT NULL AND NOT isnan(CAST(CAST(fixed_acidity AS VARCHAR) AS DOUBLE)) AND volatile_acidity IS NOT NULL AND NOT isnan(CAST(CAST(volatile_acidity AS VARCHAR) AS DOUBLE)) AND citric_acid IS NOT NULL AND NOT isnan(CAST(CAST(citric_acid AS VARCHAR) AS DOUBLE)) AND residual_sugar IS NOT NULL AND NOT isnan(CAST(CAST(residual_sugar AS VARCHAR) AS DOUBLE)) AND chlorides IS NOT NULL AND NOT isnan(CAST(CAST(chlorides AS VARCHAR) AS DOUBLE)) AND free_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(free_sulfur_dioxide AS VARCHAR) AS DOUBLE)) AND total_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(total_sulfur_dioxide AS VARCHAR) AS DOUBLE)) AND density IS NOT NULL AND NOT isnan(CAST(CAST(density AS VARCHAR) AS DOUBLE)) AND ph IS NOT NULL AND NOT isnan(CAST(CAST(ph AS VARCHAR) AS DOUBLE)) AND sulphates IS NOT NULL AND NOT isnan(CAST(CAST(sulphates AS VARCHAR) AS DOUBLE)) AND alcohol IS NOT NULL AND NOT isnan(CAST(CAST(alcohol AS VARCHAR) AS DOUBLE)) GROUP BY quality)
SELECT CAST((SELECT sum(n) FROM g) AS BIGINT) AS rows,
       (SELECT quality FROM g ORDER BY n DESC, quality ASC LIMIT 1) AS majority_grade,
       (SELECT max(n) FROM g) * 1.0 / (SELECT sum(n) FROM g) AS share
