-- Gaps of more than ten minutes between the arrivals of a pod's samples; the newest arrival of all is the clock.
WITH seen AS (
  SELECT namespace, pod, received_at, lead(received_at) OVER (PARTITION BY namespace, pod ORDER BY received_at) AS following,
         max(received_at) OVER () AS clock
  FROM metric_samples
)
SELECT namespace, pod, received_at AS last_seen, received_at + INTERVAL 10 MINUTE AS alarm_at, following AS resumed_at
FROM seen WHERE coalesce(following, clock) > received_at + INTERVAL 10 MINUTE
