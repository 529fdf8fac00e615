-- Names and inferred types of the delivered training files' columns.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM csv_lines),
h AS (SELECT file_name, text AS header FROM l WHERE line_no = 1),
train_header AS (
  SELECT any_value(header) AS header FROM h WHERE file_name LIKE '%TrainingDataset%'),
names AS (
  SELECT unnest(string_split(header, ';')) AS raw_name,
         generate_subscripts(string_split(header, ';'), 1) AS pos
  FROM train_header),
train_data AS (
  SELECT l.text FROM l JOIN h USING (file_name)
  WHERE l.file_name LIKE '%TrainingDataset%' AND l.line_no > 1
    AND trim(l.text, ' ') <> '' AND l.text <> h.header),
train_cells AS (
  SELECT trim(cell, ' ') AS cell, pos FROM (
    SELECT unnest(string_split(text, ';')) AS cell, generate_subscripts(string_split(text, ';'), 1) AS pos
    FROM train_data) t
  WHERE trim(cell, ' ') <> ''),
kinds AS (
  SELECT pos, count(*) AS n,
         count_if(NOT (regexp_matches(cell, '^[+-]?[0-9]+$') AND TRY_CAST(cell AS INTEGER) IS NOT NULL)) AS not_int,
         count_if(NOT (regexp_matches(cell, '^[+-]?[0-9]+$') AND TRY_CAST(cell AS BIGINT) IS NOT NULL)) AS not_long,
         count_if(NOT (regexp_matches(cell, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR cell = 'NaN')) AS not_number
  FROM train_cells GROUP BY pos),
types AS (
  SELECT names.pos, trim(replace(names.raw_name, '"', ''), ' ') AS column_name,
         CASE WHEN kinds.n IS NULL THEN 'string'
              WHEN kinds.not_int = 0 THEN 'int'
              WHEN kinds.not_long = 0 THEN 'bigint'
              WHEN kinds.not_number = 0 THEN 'double'
              ELSE 'string' END AS inferred_type
  FROM names LEFT JOIN kinds ON kinds.pos = names.pos)
SELECT CAST(pos AS INT) AS ordinal, column_name, inferred_type FROM types
