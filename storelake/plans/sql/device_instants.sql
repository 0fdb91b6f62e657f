-- The readings that belong to a device and have a readable time.
SELECT *
FROM ${typed_readings}
WHERE storeid IS NOT NULL AND devicetype IS NOT NULL AND reading_time IS NOT NULL
