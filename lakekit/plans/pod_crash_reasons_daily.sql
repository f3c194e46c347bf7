-- Failed pod reports per namespace, day, reason and first message line.
SELECT namespace, CAST(ts AS DATE) AS day, reason,
       CASE WHEN message IS NULL THEN NULL ELSE split_part(message, chr(10), 1) END AS first_line,
       count(*) AS failures, count(DISTINCT pod_uid) AS pods, max(restart_count) AS max_restarts
FROM pod_events WHERE phase = 'Failed'
GROUP BY ALL
