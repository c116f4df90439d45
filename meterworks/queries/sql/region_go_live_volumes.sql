SELECT region, region_names.go_live,
       count(line) - count(*) FILTER (file_date >= region_names.go_live) AS lines_before,
       count(*) FILTER (file_date >= region_names.go_live) AS lines_since
FROM region_names
LEFT JOIN line_regions USING (region)
GROUP BY ALL
