-- Topic records numbered anew from 0 within each partition.
SELECT topic, "partition",
       row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS new_offset,
       "offset" AS old_offset, key, value, "timestamp"
FROM topic_records
