SELECT *, max(max_sequence_no) OVER so_far AS high_water_mark,
    (sum(row_count) OVER so_far)::BIGINT AS total_rows
FROM (
    SELECT enqueued_at::DATE AS load_date, partition_id, count(*) AS row_count,
        count(DISTINCT sequence_no) AS messages,
        count(*) FILTER (
            coalesce(orderid, customerid, region, storeid, product, ordertime, devicetype,
                devicestatus, anomalytype) IS NULL
            AND coalesce(quantity, unitprice, salesamount, temperature, anomalyflag) IS NULL
        ) AS null_rows,
        min(sequence_no) AS min_sequence_no, max(sequence_no) AS max_sequence_no
    FROM ${decoded_messages}
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY partition_id ORDER BY load_date)
