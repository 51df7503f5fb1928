WITH
-- include export_records
SELECT line_id, file_name, line, if(len(fields) = 23, 'bad_number', 'field_count') AS reason, bad_column
FROM data_lines LEFT JOIN bad_numbers USING (line_id)
WHERE len(fields) <> 23 OR bad_column IS NOT NULL
