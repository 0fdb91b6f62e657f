SELECT file_name, line_no,
    CASE
        WHEN line_text = header THEN 'header_copy'
        WHEN fields < 14 THEN 'too_few_fields'
        WHEN fields > 14 THEN 'too_many_fields'
        WHEN storeid IS NULL THEN 'no_store'
        WHEN ${iso_ordertime} IS NULL THEN 'bad_time'
        WHEN temperature IS NOT NULL AND ${temperature_number} IS NULL THEN 'bad_temperature'
        WHEN anomalyflag IS NOT NULL AND coalesce(${flag_number}, 2) NOT IN (0, 1) THEN 'bad_flag'
    END AS reason,
    line_text
FROM ${parsed_lines}
WHERE reason IS NOT NULL
