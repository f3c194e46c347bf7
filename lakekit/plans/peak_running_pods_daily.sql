-- Most pods running at one moment per namespace and day: counted at every change and every midnight.
WITH states AS (SELECT pod_uid, ts, arg_max({'ns': namespace, 'running': coalesce(phase = 'Running', false)}, event_id) AS s FROM pod_events GROUP BY ALL),
spells AS (SELECT s.ns AS namespace, ts AS lo, lead(ts) OVER (PARTITION BY pod_uid ORDER BY ts) AS hi, s.running AS running FROM states),
moments AS (
  SELECT DISTINCT ts FROM pod_events
  UNION SELECT CAST(unnest(generate_series(min(CAST(ts AS DATE)), max(CAST(ts AS DATE)), INTERVAL 1 DAY)) AS TIMESTAMPTZ) FROM pod_events
),
counted AS (
  SELECT namespace, m.ts, count(*) AS n FROM moments m JOIN spells p ON p.running AND p.lo <= m.ts AND (p.hi IS NULL OR p.hi > m.ts) GROUP BY ALL
)
SELECT namespace, CAST(ts AS DATE) AS day, max(n) AS peak, min_by(ts, (-n, ts)) AS peak_at FROM counted GROUP BY ALL
