-- Per node and UTC day: reports, distinct pods, failed reports and pods, highest restart count.
SELECT node, CAST(ts AS DATE) AS day,
       count(*) AS events,
       count(DISTINCT pod_uid) AS pods,
       count(*) FILTER (WHERE phase = 'Failed') AS failed_events,
       count(DISTINCT pod_uid) FILTER (WHERE phase = 'Failed') AS failed_pods,
       max(restart_count) AS max_restarts
FROM pod_events
GROUP BY ALL
