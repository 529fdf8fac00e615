-- Rows that cannot be used, each with the first reason that applies.
SELECT sample_id, fold, reason FROM (
  SELECT sample_id, fold,
         CASE WHEN quality IS NULL THEN 'label_missing'
              WHEN quality < 0 OR quality > 99 THEN 'label_out_of_range'
              WHEN fixed_acidity IS NULL OR volatile_acidity IS NULL OR citric_acid IS NULL OR residual_sugar IS NULL OR chlorides IS NULL OR free_sulfur_dioxide IS NULL OR total_sulfur_dioxide IS NULL OR density IS NULL OR ph IS NULL OR sulphates IS NULL OR alcohol IS NULL THEN 'feature_missing'
              WHEN isnan(CAST(CAST(fixed_acidity AS VARCHAR) AS DOUBLE)) OR isnan(CAST(CAST(volatile_acidity AS VARCHAR) AS DOUBLE)) OR isnan(CAST(CAST(citric_acid AS VARCHAR) AS DOUBLE)) OR isnan(CAST(CAST(residual_sugar AS VARCHAR) AS DOUBLE)) OR isnan(CAST(CAST(chlorides AS VARCHAR) AS DOUBLE)) OR isnan(CAST(CAST(free_sulfur_dioxide AS VARCHAR) AS DOUBLE)) OR isnan(CAST(CAST(total_sulfur_dioxide AS VARCHAR) AS DOUBLE)) OR isnan(CAST(CAST(density AS VARCHAR) AS DOUBLE)) OR isnan(CAST(CAST(ph AS VARCHAR) AS DOUBLE)) OR isnan(CAST(CAST(sulphates AS VARCHAR) AS DOUBLE)) OR isnan(CAST(CAST(alcohol AS VARCHAR) AS DOUBLE)) THEN 'feature_nan' END AS reason
  FROM wine_samples) t
WHERE reason IS NOT NULL
