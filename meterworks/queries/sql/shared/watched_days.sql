SELECT unnest(generate_series(DATE '2024-02-01', DATE '2024-03-04', INTERVAL 1 DAY))::DATE AS file_date
