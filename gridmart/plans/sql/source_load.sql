SELECT file_name, count(outcome) AS data_lines,
       count(*) FILTER (outcome = 'broken') AS broken_lines,
       count(*) FILTER (outcome = 'null_key') AS null_key_lines,
       count(*) FILTER (outcome = 'repeated_key') AS repeated_key_lines,
       count(*) FILTER (outcome = 'loaded') AS loaded_rows, count(is_orphan) AS orphan_rows,
       if(loaded_rows = data_lines, 'OK', 'MISMATCH') AS verdict
FROM delivered_files
LEFT JOIN judged_lines USING (file_name)
LEFT JOIN orphaned_lines USING (file_name, line_no)
GROUP BY file_name
