-- Rows per fold and grade with each grade's share of its fold.
SELECT fold, quality, CAST(count(*) AS BIGINT) AS rows,
       count(*) * 1.0 / sum(count(*)) OVER (PARTITION BY fold) AS share
FROM wine_samples GROUP BY fold, quality
