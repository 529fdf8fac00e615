-- Exhaustive search for the best Gini split of usable train rows.
WITH train AS (SELECT * FROM wine_samples WHERE fold = 'train' AND quality IS NOT NULL AND quality BETWEEN 0 AND 99 AND fixed_acidity IS NOT NULL AND NOT isnan(CAST(CAST(fixed_acidity AS VARCHAR) AS DOUBLE)) AND volatile_acidity IS NOT NULL AND NOT isnan(CAST(CAST(volatile_acidity AS VARCHAR) AS DOUBLE)) AND citric_acid IS NOT NULL AND NOT isnan(CAST(CAST(citric_acid AS VARCHAR) AS DOUBLE)) AND residual_sugar IS NOT NULL AND NOT isnan(CAST(CAST(residual_sugar AS VARCHAR) AS DOUBLE)) AND chlorides IS NOT NULL AND NOT isnan(CAST(CAST(chlorides AS VARCHAR) AS DOUBLE)) AND free_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(free_sulfur_dioxide AS VARCHAR) AS DOUBLE)) AND total_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(total_sulfur_dioxide AS VARCHAR) AS DOUBLE)) AND density IS NOT NULL AND NOT isnan(CAST(CAST(density AS VARCHAR) AS DOUBLE)) AND ph IS NOT NULL AND NOT isnan(CAST(CAST(ph AS VARCHAR) AS DOUBLE)) AND sulphates IS NOT NULL AND NOT isnan(CAST(CAST(sulphates AS VARCHAR) AS DOUBLE)) AND alcohol IS NOT NULL AND NOT isnan(CAST(CAST(alcohol AS VARCHAR) AS DOUBLE))),
long AS (SELECT 1 AS ordinal, 'fixed_acidity' AS feature, fixed_acidity AS value, quality FROM train UNION ALL SELECT 2 AS ordinal, 'volatile_acidity' AS feature, volatile_acidity AS value, quality FROM train UNION ALL SELECT 3 AS ordinal, 'citric_acid' AS feature, citric_acid AS value, quality FROM train UNION ALL SELECT 4 AS ordinal, 'residual_sugar' AS feature, residual_sugar AS value, quality FROM train UNION ALL SELECT 5 AS ordinal, 'chlorides' AS feature, chlorides AS value, quality FROM train UNION ALL SELECT 6 AS ordinal, 'free_sulfur_dioxide' AS feature, free_sulfur_dioxide AS value, quality FROM train UNION ALL SELECT 7 AS ordinal, 'total_sulfur_dioxide' AS feature, total_sulfur_dioxide AS value, quality FROM train UNION ALL SELECT 8 AS ordinal, 'density' AS feature, density AS value, quality FROM train UNION ALL SELECT 9 AS ordinal, 'ph' AS feature, ph AS value, quality FROM train UNION ALL SELECT 10 AS ordinal, 'sulphates' AS feature, sulphates AS value, quality FROM train UNION ALL SELECT 11 AS ordinal, 'alcohol' AS feature, alcohol AS value, quality FROM train),
vg AS (SELECT ordinal, feature, value, quality, count(*) AS c FROM long GROUP BY ALL),
vals AS (SELECT DISTINCT ordinal, feature, value FROM vg),
grades AS (SELECT DISTINCT quality FROM vg),
grid AS (
  SELECT v.ordinal, v.feature, v.value, g.quality, coalesce(x.c, 0) AS c
  FROM vals v CROSS JOIN grades g
  LEFT JOIN vg x ON x.ordinal = v.ordinal AND x.value = v.value AND x.quality = g.quality),
pre AS (
  SELECT ordinal, feature, value, quality,
         sum(c) OVER (PARTITION BY ordinal, quality ORDER BY value) AS l,
         sum(c) OVER (PARTITION BY ordinal, quality) AS t
  FROM grid),
cand AS (
  SELECT ordinal, feature, value,
         sum(l) AS nl, sum(t) AS n,
         sum(l * l) AS sl, sum((t - l) * (t - l)) AS sr, sum(t * t) AS st
  FROM pre GROUP BY ordinal, feature, value),
nxt AS (SELECT *, lead(value) OVER (PARTITION BY ordinal ORDER BY value) AS next_value FROM cand)
SELECT feature, (value + next_value) / 2 AS threshold,
       CAST(nl AS BIGINT) AS left_rows, CAST(n - nl AS BIGINT) AS right_rows,
       (sl * 1.0 / nl + sr * 1.0 / (n - nl) - st * 1.0 / n) / n AS gain
FROM nxt WHERE next_value IS NOT NULL
ORDER BY gain DESC, ordinal ASC, threshold ASC
LIMIT 1
