WITH starting AS (SELECT * FROM ${sales_clean} WHERE orderid IS NOT NULL),
latest AS (
    SELECT * EXCLUDE (partition_id, sequence_no, body, well_formed)
        REPLACE (coalesce(product, 'Unknown') AS product, ${iso_ordertime} AS ordertime)
    FROM ${decoded_messages}
    WHERE orderid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY orderid ORDER BY enqueued_at DESC, partition_id DESC, sequence_no DESC
    ) = 1
)
SELECT *, if(orderid IN (SELECT orderid FROM starting), 'updated', 'inserted') AS origin FROM latest
UNION ALL
SELECT *, NULL, 'kept' FROM starting ANTI JOIN latest USING (orderid)
