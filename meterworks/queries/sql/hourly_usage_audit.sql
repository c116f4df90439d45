SELECT * FROM usage_findings WHERE file_date IS NULL OR file_date < DATE '2024-03-01'
