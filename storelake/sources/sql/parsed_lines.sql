-- Every data line of device_csv_lines with its file's header and its fields.
WITH filled AS (
    SELECT *, first_value(line_text) OVER file AS header
    FROM device_csv_lines
    WHERE trim(line_text, ' ') <> ''
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
    QUALIFY row_number() OVER file > 1
), split AS (
    SELECT *, [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)
    ] AS f
    FROM filled
)
SELECT file_name, line_no, line_text, header, len(f) AS fields,
    f[1] AS orderid, f[2] AS customerid, f[3] AS region, f[4] AS storeid, f[5] AS product,
    f[6] AS quantity, f[7] AS unitprice, f[8] AS salesamount, f[9] AS ordertime,
    f[10] AS devicetype, f[11] AS temperature, f[12] AS devicestatus, f[13] AS anomalyflag,
    f[14] AS anomalytype
FROM split
