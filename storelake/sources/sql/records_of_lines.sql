SELECT * EXCLUDE (file_name, line_no, line_text, header, fields) FROM ${parsed_lines}
