SELECT * EXCLUDE (partition_id, sequence_no, enqueued_at, body, well_formed)
FROM ${decoded_messages}
