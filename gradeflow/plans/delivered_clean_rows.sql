-- Clean rows of every delivered file, cells bound by header name.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM csv_lines),
h AS (
  SELECT file_name, text AS header,
         list_transform(string_split(text, ';'), lambda x: trim(replace(x, '"', ''), ' ')) AS names
  FROM l WHERE line_no = 1),
p AS (
  SELECT file_name, header, len(names) = 12 AS right_width,
         list_position(names, 'fixed_acidity') AS p0,
         list_position(names, 'volatile_acidity') AS p1,
         list_position(names, 'citric_acid') AS p2,
         list_position(names, 'residual_sugar') AS p3,
         list_position(names, 'chlorides') AS p4,
         list_position(names, 'free_sulfur_dioxide') AS p5,
         list_position(names, 'total_sulfur_dioxide') AS p6,
         list_position(names, 'density') AS p7,
         list_position(names, 'ph') AS p8,
         list_position(names, 'sulphates') AS p9,
         list_position(names, 'alcohol') AS p10,
         list_position(names, 'quality') AS p11
  FROM h),
d AS (
  SELECT l.file_name, l.line_no, string_split(l.text, ';') AS cells, p.*
  FROM l JOIN p USING (file_name)
  WHERE l.line_no > 1 AND trim(l.text, ' ') <> '' AND l.text <> p.header),
clean AS (
  SELECT * FROM d
  WHERE right_width AND coalesce(p0, 0) > 0 AND coalesce(p1, 0) > 0 AND coalesce(p2, 0) > 0 AND coalesce(p3, 0) > 0 AND coalesce(p4, 0) > 0 AND coalesce(p5, 0) > 0 AND coalesce(p6, 0) > 0 AND coalesce(p7, 0) > 0 AND coalesce(p8, 0) > 0 AND coalesce(p9, 0) > 0 AND coalesce(p10, 0) > 0 AND coalesce(p11, 0) > 0
    AND len(cells) = 12
    AND (trim(cells[p0], ' ') = '' OR regexp_matches(trim(cells[p0], ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR trim(cells[p0], ' ') = 'NaN')
         AND (trim(cells[p1], ' ') = '' OR regexp_matches(trim(cells[p1], ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR trim(cells[p1], ' ') = 'NaN')
         AND (trim(cells[p2], ' ') = '' OR regexp_matches(trim(cells[p2], ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR trim(cells[p2], ' ') = 'NaN')
         AND (trim(cells[p3], ' ') = '' OR regexp_matches(trim(cells[p3], ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR trim(cells[p3], ' ') = 'NaN')
         AND (trim(cells[p4], ' ') = '' OR regexp_matches(trim(cells[p4], ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR trim(cells[p4], ' ') = 'NaN')
         AND (trim(cells[p5], ' ') = '' OR regexp_matches(trim(cells[p5], ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR trim(cells[p5], ' ') = 'NaN')
         AND (trim(cells[p6], ' ') = '' OR regexp_matches(trim(cells[p6], ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR trim(cells[p6], ' ') = 'NaN')
         AND (trim(cells[p7], ' ') = '' OR regexp_matches(trim(cells[p7], ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR trim(cells[p7], ' ') = 'NaN')
         AND (trim(cells[p8], ' ') = '' OR regexp_matches(trim(cells[p8], ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR trim(cells[p8], ' ') = 'NaN')
         AND (trim(cells[p9], ' ') = '' OR regexp_matches(trim(cells[p9], ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR trim(cells[p9], ' ') = 'NaN')
         AND (trim(cells[p10], ' ') = '' OR regexp_matches(trim(cells[p10], ' '), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR trim(cells[p10], ' ') = 'NaN')
    AND regexp_matches(trim(cells[p11], ' '), '^[+-]?[0-9]+$') AND TRY_CAST(trim(cells[p11], ' ') AS INTEGER) IS NOT NULL)
SELECT file_name, line_no,
       CASE WHEN trim(cells[p0], ' ') = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN trim(cells[p0], ' ') = '' THEN NULL ELSE CAST(trim(cells[p0], ' ') AS DOUBLE) END AS fixed_acidity,
       CASE WHEN trim(cells[p1], ' ') = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN trim(cells[p1], ' ') = '' THEN NULL ELSE CAST(trim(cells[p1], ' ') AS DOUBLE) END AS volatile_acidity,
       CASE WHEN trim(cells[p2], ' ') = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN trim(cells[p2], ' ') = '' THEN NULL ELSE CAST(trim(cells[p2], ' ') AS DOUBLE) END AS citric_acid,
       CASE WHEN trim(cells[p3], ' ') = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN trim(cells[p3], ' ') = '' THEN NULL ELSE CAST(trim(cells[p3], ' ') AS DOUBLE) END AS residual_sugar,
       CASE WHEN trim(cells[p4], ' ') = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN trim(cells[p4], ' ') = '' THEN NULL ELSE CAST(trim(cells[p4], ' ') AS DOUBLE) END AS chlorides,
       CASE WHEN trim(cells[p5], ' ') = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN trim(cells[p5], ' ') = '' THEN NULL ELSE CAST(trim(cells[p5], ' ') AS DOUBLE) END AS free_sulfur_dioxide,
       CASE WHEN trim(cells[p6], ' ') = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN trim(cells[p6], ' ') = '' THEN NULL ELSE CAST(trim(cells[p6], ' ') AS DOUBLE) END AS total_sulfur_dioxide,
       CASE WHEN trim(cells[p7], ' ') = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN trim(cells[p7], ' ') = '' THEN NULL ELSE CAST(trim(cells[p7], ' ') AS DOUBLE) END AS density,
       CASE WHEN trim(cells[p8], ' ') = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN trim(cells[p8], ' ') = '' THEN NULL ELSE CAST(trim(cells[p8], ' ') AS DOUBLE) END AS ph,
       CASE WHEN trim(cells[p9], ' ') = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN trim(cells[p9], ' ') = '' THEN NULL ELSE CAST(trim(cells[p9], ' ') AS DOUBLE) END AS sulphates,
       CASE WHEN trim(cells[p10], ' ') = 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN trim(cells[p10], ' ') = '' THEN NULL ELSE CAST(trim(cells[p10], ' ') AS DOUBLE) END AS alcohol,
       CAST(trim(cells[p11], ' ') AS INTEGER) AS quality
FROM clean
