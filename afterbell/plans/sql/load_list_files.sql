SELECT file_id, line_no, column_no, feed, report_date, names[column_no] AS column_name,
       nullif(fields[column_no], '') AS field_value
FROM (SELECT *, generate_subscripts(names, 1)::INT AS column_no FROM data_lines)
WHERE feed IN ('gl', 'hl') AND report_date IS NOT NULL
