SELECT process, feed, file_date, line_no, fields, start_time, parse_error FROM parsed_lines
