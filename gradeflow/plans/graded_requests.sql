-- Every distinct scoring request graded by the linear model; missing or NaN measurements give nulls.
WITH RECURSIVE
usable AS (SELECT * FROM wine_samples WHERE quality IS NOT NULL AND quality BETWEEN 0 AND 99 AND fixed_acidity IS NOT NULL AND NOT isnan(CAST(CAST(fixed_acidity AS VARCHAR) AS DOUBLE)) AND volatile_acidity IS NOT NULL AND NOT isnan(CAST(CAST(volatile_acidity AS VARCHAR) AS DOUBLE)) AND citric_acid IS NOT NULL AND NOT isnan(CAST(CAST(citric_acid AS VARCHAR) AS DOUBLE)) AND residual_sugar IS NOT NULL AND NOT isnan(CAST(CAST(residual_sugar AS VARCHAR) AS DOUBLE)) AND chlorides IS NOT NULL AND NOT isnan(CAST(CAST(chlorides AS VARCHAR) AS DOUBLE)) AND free_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(free_sulfur_dioxide AS VARCHAR) AS DOUBLE)) AND total_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(total_sulfur_dioxide AS VARCHAR) AS DOUBLE)) AND density IS NOT NULL AND NOT isnan(CAST(CAST(density AS VARCHAR) AS DOUBLE)) AND ph IS NOT NULL AND NOT isnan(CAST(CAST(ph AS VARCHAR) AS DOUBLE)) AND sulphates IS NOT NULL AND NOT isnan(CAST(CAST(sulphates AS VARCHAR) AS DOUBLE)) AND alcohol IS NOT NULL AND NOT isnan(CAST(CAST(alcohol AS VARCHAR) AS DOUBLE))),
moments AS (
  SELECT [[covar_pop(fixed_acidity, fixed_acidity), covar_pop(fixed_acidity, volatile_acidity), covar_pop(fixed_acidity, citric_acid), covar_pop(fixed_acidity, residual_sugar), covar_pop(fixed_acidity, chlorides), covar_pop(fixed_acidity, free_sulfur_dioxide), covar_pop(fixed_acidity, total_sulfur_dioxide), covar_pop(fixed_acidity, density), covar_pop(fixed_acidity, ph), covar_pop(fixed_acidity, sulphates), covar_pop(fixed_acidity, alcohol), covar_pop(fixed_acidity, quality)],
     [covar_pop(volatile_acidity, fixed_acidity), covar_pop(volatile_acidity, volatile_acidity), covar_pop(volatile_acidity, citric_acid), covar_pop(volatile_acidity, residual_sugar), covar_pop(volatile_acidity, chlorides), covar_pop(volatile_acidity, free_sulfur_dioxide), covar_pop(volatile_acidity, total_sulfur_dioxide), covar_pop(volatile_acidity, density), covar_pop(volatile_acidity, ph), covar_pop(volatile_acidity, sulphates), covar_pop(volatile_acidity, alcohol), covar_pop(volatile_acidity, quality)],
     [covar_pop(citric_acid, fixed_acidity), covar_pop(citric_acid, volatile_acidity), covar_pop(citric_acid, citric_acid), covar_pop(citric_acid, residual_sugar), covar_pop(citric_acid, chlorides), covar_pop(citric_acid, free_sulfur_dioxide), covar_pop(citric_acid, total_sulfur_dioxide), covar_pop(citric_acid, density), covar_pop(citric_acid, ph), covar_pop(citric_acid, sulphates), covar_pop(citric_acid, alcohol), covar_pop(citric_acid, quality)],
     [covar_pop(residual_sugar, fixed_acidity), covar_pop(residual_sugar, volatile_acidity), covar_pop(residual_sugar, citric_acid), covar_pop(residual_sugar, residual_sugar), covar_pop(residual_sugar, chlorides), covar_pop(residual_sugar, free_sulfur_dioxide), covar_pop(residual_sugar, total_sulfur_dioxide), covar_pop(residual_sugar, density), covar_pop(residual_sugar, ph), covar_pop(residual_sugar, sulphates), covar_pop(residual_sugar, alcohol), covar_pop(residual_sugar, quality)],
     [covar_pop(chlorides, fixed_acidity), covar_pop(chlorides, volatile_acidity), covar_pop(chlorides, citric_acid), covar_pop(chlorides, residual_sugar), covar_pop(chlorides, chlorides), covar_pop(chlorides, free_sulfur_dioxide), covar_pop(chlorides, total_sulfur_dioxide), covar_pop(chlorides, density), covar_pop(chlorides, ph), covar_pop(chlorides, sulphates), covar_pop(chlorides, alcohol), covar_pop(chlorides, quality)],
     [covar_pop(free_sulfur_dioxide, fixed_acidity), covar_pop(free_sulfur_dioxide, volatile_acidity), covar_pop(free_sulfur_dioxide, citric_acid), covar_pop(free_sulfur_dioxide, residual_sugar), covar_pop(free_sulfur_dioxide, chlorides), covar_pop(free_sulfur_dioxide, free_sulfur_dioxide), covar_pop(free_sulfur_dioxide, total_sulfur_dioxide), covar_pop(free_sulfur_dioxide, density), covar_pop(free_sulfur_dioxide, ph), covar_pop(free_sulfur_dioxide, sulphates), covar_pop(free_sulfur_dioxide, alcohol), covar_pop(free_sulfur_dioxide, quality)],
     [covar_pop(total_sulfur_dioxide, fixed_acidity), covar_pop(total_sulfur_dioxide, volatile_acidity), covar_pop(total_sulfur_dioxide, citric_acid), covar_pop(total_sulfur_dioxide, residual_sugar), covar_pop(total_sulfur_dioxide, chlorides), covar_pop(total_sulfur_dioxide, free_sulfur_dioxide), covar_pop(total_sulfur_dioxide, total_sulfur_dioxide), covar_pop(total_sulfur_dioxide, density), covar_pop(total_sulfur_dioxide, ph), covar_pop(total_sulfur_dioxide, sulphates), covar_pop(total_sulfur_dioxide, alcohol), covar_pop(total_sulfur_dioxide, quality)],
     [covar_pop(density, fixed_acidity), covar_pop(density, volatile_acidity), covar_pop(density, citric_acid), covar_pop(density, residual_sugar), covar_pop(density, chlorides), covar_pop(density, free_sulfur_dioxide), covar_pop(density, total_sulfur_dioxide), covar_pop(density, density), covar_pop(density, ph), covar_pop(density, sulphates), covar_pop(density, alcohol), covar_pop(density, quality)],
     [covar_pop(ph, fixed_acidity), covar_pop(ph, volatile_acidity), covar_pop(ph, citric_acid), covar_pop(ph, residual_sugar), covar_pop(ph, chlorides), covar_pop(ph, free_sulfur_dioxide), covar_pop(ph, total_sulfur_dioxide), covar_pop(ph, density), covar_pop(ph, ph), covar_pop(ph, sulphates), covar_pop(ph, alcohol), covar_pop(ph, quality)],
     [covar_pop(sulphates, fixed_acidity), covar_pop(sulphates, volatile_acidity), covar_pop(sulphates, citric_acid), covar_pop(sulphates, residual_sugar), covar_pop(sulphates, chlorides), covar_pop(sulphates, free_sulfur_dioxide), covar_pop(sulphates, total_sulfur_dioxide), covar_pop(sulphates, density), covar_pop(sulphates, ph), covar_pop(sulphates, sulphates), covar_pop(sulphates, alcohol), covar_pop(sulphates, quality)],
     [covar_pop(alcohol, fixed_acidity), covar_pop(alcohol, volatile_acidity), covar_pop(alcohol, citric_acid), covar_pop(alcohol, residual_sugar), covar_pop(alcohol, chlorides), covar_pop(alcohol, free_sulfur_dioxide), covar_pop(alcohol, total_sulfur_dioxide), covar_pop(alcohol, density), covar_pop(alcohol, ph), covar_pop(alcohol, sulphates), covar_pop(alcohol, alcohol), covar_pop(alcohol, quality)]] AS m,
         [avg(fixed_acidity), avg(volatile_acidity), avg(citric_acid), avg(residual_sugar), avg(chlorides), avg(free_sulfur_dioxide), avg(total_sulfur_dioxide), avg(density), avg(ph), avg(sulphates), avg(alcohol)] AS means,
         avg(quality) AS mean_y,
         min(quality) AS lo, max(quality) AS hi
  FROM usable WHERE fold = 'train'),
elimination(k, m) AS (
  SELECT 1, m FROM moments
  UNION ALL
  SELECT k + 1,
         list_transform(range(1, len(m) + 1), lambda i:
           CASE WHEN i = k THEN list_transform(m[k], lambda x: x / m[k][k])
                ELSE list_transform(range(1, len(m[i]) + 1), lambda j: m[i][j] - m[i][k] * m[k][j] / m[k][k]) END)
  FROM elimination WHERE k <= len(m)),
model AS (
  SELECT list_transform(e.m, lambda r: r[len(r)]) AS w,
         mo.mean_y - list_sum(list_transform(range(1, 11 + 1), lambda i: e.m[i][len(e.m[i])] * mo.means[i])) AS b,
         mo.lo, mo.hi
  FROM elimination e, moments mo WHERE e.k = 11 + 1),
scored AS (
  SELECT t.sample_id, t.quality, t.color, t.winery_id,
         model.b + list_sum(list_transform(range(1, 11 + 1), lambda i: model.w[i] * [t.fixed_acidity, t.volatile_acidity, t.citric_acid, t.residual_sugar, t.chlorides, t.free_sulfur_dioxide, t.total_sulfur_dioxide, t.density, t.ph, t.sulphates, t.alcohol][i])) AS raw,
         round(model.b + list_sum(list_transform(range(1, 11 + 1), lambda i: model.w[i] * [t.fixed_acidity, t.volatile_acidity, t.citric_acid, t.residual_sugar, t.chlorides, t.free_sulfur_dioxide, t.total_sulfur_dioxide, t.density, t.ph, t.sulphates, t.alcohol][i]))) + 0.0 AS prediction
  FROM usable t, model WHERE t.fold = 'test'),
requests AS (SELECT DISTINCT ON (request_id) * FROM scoring_requests),
graded AS (
  SELECT r.request_id, r.winery_id, r.submitted_at,
         CASE WHEN r.fixed_acidity IS NOT NULL AND NOT isnan(CAST(CAST(r.fixed_acidity AS VARCHAR) AS DOUBLE)) AND r.volatile_acidity IS NOT NULL AND NOT isnan(CAST(CAST(r.volatile_acidity AS VARCHAR) AS DOUBLE)) AND r.citric_acid IS NOT NULL AND NOT isnan(CAST(CAST(r.citric_acid AS VARCHAR) AS DOUBLE)) AND r.residual_sugar IS NOT NULL AND NOT isnan(CAST(CAST(r.residual_sugar AS VARCHAR) AS DOUBLE)) AND r.chlorides IS NOT NULL AND NOT isnan(CAST(CAST(r.chlorides AS VARCHAR) AS DOUBLE)) AND r.free_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(r.free_sulfur_dioxide AS VARCHAR) AS DOUBLE)) AND r.total_sulfur_dioxide IS NOT NULL AND NOT isnan(CAST(CAST(r.total_sulfur_dioxide AS VARCHAR) AS DOUBLE)) AND r.density IS NOT NULL AND NOT isnan(CAST(CAST(r.density AS VARCHAR) AS DOUBLE)) AND r.ph IS NOT NULL AND NOT isnan(CAST(CAST(r.ph AS VARCHAR) AS DOUBLE)) AND r.sulphates IS NOT NULL AND NOT isnan(CAST(CAST(r.sulphates AS VARCHAR) AS DOUBLE)) AND r.alcohol IS NOT NULL AND NOT isnan(CAST(CAST(r.alcohol AS VARCHAR) AS DOUBLE)) THEN model.b + list_sum(list_transform(range(1, 11 + 1), lambda i: model.w[i] * [r.fixed_acidity, r.volatile_acidity, r.citric_acid, r.residual_sugar, r.chlorides, r.free_sulfur_dioxide, r.total_sulfur_dioxide, r.density, r.ph, r.sulphates, r.alcohol][i])) END AS prediction
  FROM requests r, model)
SELECT request_id, winery_id, submitted_at, prediction, CAST(round(prediction) AS INT) AS grade FROM graded
