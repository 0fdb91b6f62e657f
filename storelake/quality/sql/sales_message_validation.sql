SELECT DISTINCT partition_id, sequence_no, orderid,
    CASE
        WHEN coalesce(octet_length(body), 0) = 0 THEN 'empty'
        WHEN NOT well_formed THEN 'malformed'
        WHEN coalesce(orderid, '') = '' THEN 'no_order'
        WHEN coalesce(storeid, '') = '' THEN 'no_store'
        WHEN ${iso_ordertime} IS NULL THEN 'bad_time'
        WHEN quantity IS NULL OR salesamount IS NULL THEN 'no_amount'
        ELSE 'ok'
    END AS verdict
FROM ${decoded_messages}
