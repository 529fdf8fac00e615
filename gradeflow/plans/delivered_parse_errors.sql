-- Parse problems per delivered file, read by position: numbers, the 7th and 12th of them whole.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM csv_lines),
h AS (SELECT file_name, text AS header FROM l WHERE line_no = 1),
types AS (
  SELECT pos, CASE WHEN pos IN (7, 12) THEN 'whole' ELSE 'decimal' END AS kind
  FROM range(1, 13) t(pos)),
width AS (SELECT count(*) AS w FROM types),
c AS (
  SELECT l.file_name, l.line_no, l.text, p.text AS previous_text,
         l.line_no > 1 AND trim(l.text, ' ') = '' AS is_blank,
         l.line_no > 1 AND trim(l.text, ' ') <> '' AND l.text = h.header AS is_repeat,
         l.line_no > 1 AND trim(l.text, ' ') <> '' AND l.text IS DISTINCT FROM h.header AS is_data
  FROM l LEFT JOIN h USING (file_name)
  LEFT JOIN l p ON p.file_name = l.file_name AND p.line_no = l.line_no - 1),
per_line AS (
  SELECT file_name,
         CAST(count_if(is_data) AS BIGINT) AS data_lines,
         CAST(count_if(is_blank) AS BIGINT) AS blank_lines,
         CAST(count_if(is_repeat) AS BIGINT) AS repeated_headers,
         CAST(count_if(is_data AND len(string_split(text, ';')) < (SELECT w FROM width)) AS BIGINT) AS short_lines,
         CAST(count_if(is_data AND len(string_split(text, ';')) > (SELECT w FROM width)) AS BIGINT) AS long_lines,
         CAST(count_if(is_data AND text = previous_text) AS BIGINT) AS repeated_lines
  FROM c GROUP BY file_name),
data_cells AS (
  SELECT file_name, trim(cell, ' ') AS cell, pos FROM (
    SELECT file_name, unnest(string_split(text, ';')) AS cell,
           generate_subscripts(string_split(text, ';'), 1) AS pos
    FROM c WHERE is_data) t),
per_cell AS (
  SELECT d.file_name,
         CAST(count_if(d.cell = '') AS BIGINT) AS empty_cells,
         CAST(count_if(d.cell <> '' AND NOT (
           CASE t.kind
             WHEN 'whole' THEN regexp_matches(d.cell, '^[+-]?[0-9]+$') AND TRY_CAST(d.cell AS BIGINT) IS NOT NULL
             ELSE regexp_matches(d.cell, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR d.cell = 'NaN' END)) AS BIGINT) AS bad_cells
  FROM data_cells d JOIN types t ON t.pos = d.pos
  GROUP BY d.file_name)
SELECT p.file_name, p.data_lines, p.blank_lines, p.repeated_headers, p.short_lines, p.long_lines,
       coalesce(q.empty_cells, 0) AS empty_cells, coalesce(q.bad_cells, 0) AS bad_cells, p.repeated_lines
FROM per_line p LEFT JOIN per_cell q USING (file_name)
