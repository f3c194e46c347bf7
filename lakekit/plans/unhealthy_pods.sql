-- Pods whose latest phase is neither Running nor Succeeded.
SELECT pod_uid, namespace, pod, phase, reason, ts FROM (
  SELECT * FROM pod_events QUALIFY row_number() OVER (PARTITION BY pod_uid ORDER BY ts DESC, event_id DESC) = 1)
WHERE phase IS NULL OR phase NOT IN ('Running', 'Succeeded')
