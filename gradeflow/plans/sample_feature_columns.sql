-- Columns of the measurement table whose name lacks 'quality', and whether each is a number.
SELECT CAST(row_number() OVER (ORDER BY ordinal_position) AS INT) AS ordinal,
       column_name,
       data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE')
         OR data_type LIKE 'DECIMAL%' AS numeric
FROM information_schema.columns
WHERE table_name = 'wine_samples' AND position('quality' IN column_name) = 0
