-- Chunks of at most 5000 rows per message, all full except the last.
SELECT poll_id, msg_no, RequestId, chunk_no, least(5000, row_count - chunk_no * 5000) AS row_count
FROM (SELECT poll_id, msg_no, RequestId, row_count,
             unnest(range(0, CAST(ceil(row_count / 5000.0) AS BIGINT))) AS chunk_no
      FROM row_counts WHERE row_count > 0)
