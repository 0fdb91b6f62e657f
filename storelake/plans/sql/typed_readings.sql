SELECT *, ${iso_ordertime} AS reading_time, ${temperature_number} AS celsius,
    coalesce(${flag_number} = 1, false) AS anomalous
FROM device_readings
