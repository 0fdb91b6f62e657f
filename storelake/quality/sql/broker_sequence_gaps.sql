SELECT partition_id, sequence_no + 1 AS first_missing, lead(sequence_no) OVER w - 1 AS last_missing,
    last_missing - sequence_no AS missing_count, enqueued_at AS before_enqueued_at,
    lead(enqueued_at) OVER w AS after_enqueued_at
FROM (SELECT DISTINCT partition_id, sequence_no, enqueued_at FROM sales_messages)
WINDOW w AS (PARTITION BY partition_id ORDER BY sequence_no)
QUALIFY missing_count > 0
