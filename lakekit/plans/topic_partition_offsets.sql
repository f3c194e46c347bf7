-- Per topic partition: records, offset range, gaps and redelivered payloads.
WITH stats AS (
  SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
         count(DISTINCT "offset") AS offsets, min("timestamp") AS first_ts, max("timestamp") AS last_ts
  FROM topic_records GROUP BY ALL
),
repeats AS (
  SELECT topic, "partition", sum(n - 1) AS redelivered
  FROM (SELECT topic, "partition", key, value, count(*) AS n FROM topic_records GROUP BY ALL)
  GROUP BY ALL
)
SELECT topic, "partition", records, min_offset, max_offset, max_offset - min_offset + 1 - offsets AS missing_offsets,
       coalesce(redelivered, 0) AS redelivered, first_ts, last_ts
FROM stats LEFT JOIN repeats USING (topic, "partition")
