SELECT source_file, line_no, line, CAST(len(string_split(line, ',')) AS INTEGER) AS fields
FROM ad_log_lines WHERE len(string_split(line, ',')) < 85
