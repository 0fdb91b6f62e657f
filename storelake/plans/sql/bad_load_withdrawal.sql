WITH good_messages AS (FROM sales_messages WHERE enqueued_at::DATE <> '2024-06-07'),
good_lines AS (FROM device_csv_lines WHERE file_name <> 'devices_00002.csv')
SELECT *
FROM (
    WITH sales_messages AS (FROM good_messages), device_csv_lines AS (FROM good_lines)
    SELECT * FROM ${gold_incremental_refresh}
)
