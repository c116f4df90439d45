SELECT process, feed, file_date, line_no, line, region, go_live
FROM usage_lines
LEFT JOIN region_names ON contains(line, region)
