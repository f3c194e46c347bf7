-- Per pod: events, failures, highest restart count and latest state.
WITH latest AS (
  SELECT pod_uid, namespace, pod, phase, reason, ts FROM pod_events
  QUALIFY row_number() OVER (PARTITION BY pod_uid ORDER BY ts DESC, event_id DESC) = 1
),
totals AS (
  SELECT pod_uid, count(*) AS events, count(*) FILTER (WHERE phase = 'Failed') AS failures,
         max(restart_count) AS max_restarts
  FROM pod_events GROUP BY pod_uid
)
SELECT pod_uid, l.namespace, l.pod, t.events, t.failures, t.max_restarts,
       l.phase AS last_phase, l.reason AS last_reason, l.ts AS last_ts
FROM totals t JOIN latest l USING (pod_uid)
