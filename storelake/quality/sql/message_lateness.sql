WITH delays AS (
    SELECT DISTINCT partition_id, sequence_no, enqueued_at,
        (epoch_us(enqueued_at) - epoch_us(${iso_ordertime})) / 1e6 AS delay
    FROM ${decoded_messages}
)
SELECT enqueued_at::DATE AS enqueued_date,
    CASE
        WHEN delay IS NULL THEN 'unknown'
        WHEN delay < 0 THEN 'early'
        WHEN delay < 60 THEN 'under_minute'
        WHEN delay < 3600 THEN 'under_hour'
        WHEN delay < 86400 THEN 'under_day'
        ELSE 'day_or_more'
    END AS band,
    count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY enqueued_date) AS day_share,
    max(delay) AS max_delay_seconds
FROM delays
GROUP BY 1, 2
