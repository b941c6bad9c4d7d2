SELECT file_name, line_no, fields, CAST(len(fields) AS INT) AS field_count
FROM split_lines
