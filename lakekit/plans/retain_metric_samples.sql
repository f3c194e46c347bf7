-- Samples inside the seven days before the report instant.
SELECT * FROM metric_samples WHERE ts >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 7 DAY
