-- Population stability index of every measurement per UTC month of submission, against the usable train fold.
WITH train AS (
  SELECT fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol FROM wine_samples
  WHERE fold = 'train' AND quality BETWEEN 0 AND 99
    AND list_bool_and(list_transform([fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol], lambda x: x IS NOT NULL AND NOT isnan(CAST(CAST(x AS VARCHAR) AS DOUBLE))))),
trained AS (UNPIVOT train ON fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol INTO NAME feature VALUE value),
ranked AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS position, count(*) OVER (PARTITION BY feature) AS n
  FROM trained),
cuts AS (
  SELECT feature, list(value) AS cuts FROM ranked, range(1, 10) AS t(k)
  WHERE position = (k * n + 9) // 10 GROUP BY feature),
sent AS (
  SELECT DISTINCT ON (request_id) CAST(date_trunc('month', submitted_at) AS DATE) AS month, fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol FROM scoring_requests),
requested AS (
  SELECT month, feature, value FROM (UNPIVOT sent ON fixed_acidity, volatile_acidity, citric_acid, residual_sugar, chlorides, free_sulfur_dioxide, total_sulfur_dioxide, density, ph, sulphates, alcohol INTO NAME feature VALUE value)
  WHERE NOT isnan(CAST(CAST(value AS VARCHAR) AS DOUBLE))),
trained_bins AS (
  SELECT feature, bin, count(*) AS n FROM (
    SELECT feature, len(list_filter(cuts, lambda c: c < value)) AS bin FROM trained JOIN cuts USING (feature))
  GROUP BY feature, bin),
requested_bins AS (
  SELECT month, feature, bin, count(*) AS n FROM (
    SELECT month, feature, len(list_filter(cuts, lambda c: c < value)) AS bin FROM requested JOIN cuts USING (feature))
  GROUP BY month, feature, bin),
totals AS (SELECT month, feature, sum(n) AS requests FROM requested_bins GROUP BY month, feature),
shares AS (
  SELECT o.month, o.feature, o.requests,
         greatest(coalesce(r.n, 0) / o.requests, 0.0001) AS now,
         greatest(coalesce(t.n, 0) / (SELECT count(*) FROM train), 0.0001) AS before
  FROM totals o CROSS JOIN range(0, 10) AS b(bin)
  LEFT JOIN requested_bins r ON r.month = o.month AND r.feature = o.feature AND r.bin = b.bin
  LEFT JOIN trained_bins t ON t.feature = o.feature AND t.bin = b.bin)
SELECT month, feature, CAST(requests AS BIGINT) AS requests, sum((now - before) * ln(now / before)) AS psi
FROM shares GROUP BY month, feature, requests
