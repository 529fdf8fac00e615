-- Each delivered file's header against the training files' header.
WITH h AS (
  SELECT file_name,
         CASE WHEN file_name LIKE '%TrainingDataset%' THEN 'train'
              WHEN file_name LIKE '%ValidationDataset%' THEN 'validation'
              WHEN file_name LIKE '%TestDataset%' THEN 'test' END AS role,
         list_transform(string_split(regexp_replace(line, '\r$', ''), ';'),
                        lambda x: trim(replace(x, '"', ''), ' ')) AS names
  FROM csv_lines WHERE line_no = 1),
ref AS (SELECT any_value(names) AS ref FROM h WHERE role = 'train'),
cmp AS (
  SELECT h.file_name, h.role, h.names, ref.ref,
         list_position(
           list_transform(range(1, greatest(len(h.names), len(ref.ref)) + 1),
                          lambda i: coalesce(h.names[i] = ref.ref[i], false)),
           false) AS first_bad
  FROM h, ref)
SELECT file_name, role, CAST(len(names) AS INT) AS header_cells,
       first_bad IS NULL AS matches,
       CAST(first_bad AS INT) AS first_mismatch
FROM cmp
