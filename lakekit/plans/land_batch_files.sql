-- Lines of batches with a committed manifest row, unchanged.
SELECT batch_id, file_name, line_no, received_at, client, body
FROM ingest_lines
WHERE batch_id IN (SELECT batch_id FROM ingest_batches WHERE committed_at IS NOT NULL)
