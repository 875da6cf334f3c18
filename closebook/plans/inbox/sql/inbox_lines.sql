WITH files AS (
    SELECT file_name, arrived_at, regexp_split_to_array(content, '\r?\n') AS lines FROM inbox_files
), numbered AS (
    SELECT file_name, arrived_at, lines[1] AS header, unnest(lines) AS line,
           generate_subscripts(lines, 1)::INT AS line_no
    FROM files
)
SELECT file_name, arrived_at, string_split(header, ',') AS header, line_no,
       string_split(line, ',') AS fields
FROM numbered WHERE line_no > 1 AND line <> ''
