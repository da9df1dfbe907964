-- Normalised network and OS value and row count of each distinct raw value.
WITH vals AS (
  SELECT 'nettype' AS field, nettype AS raw FROM train_log
  UNION ALL SELECT 'nettype', nettype FROM test_log
  UNION ALL SELECT 'uaos', uaos FROM train_log
  UNION ALL SELECT 'uaos', uaos FROM test_log
),
counts AS (
  SELECT field, CASE WHEN raw = '\N' THEN NULL ELSE raw END AS raw, count(*) AS n_rows
  FROM vals GROUP BY ALL
)
SELECT field, raw,
  CASE WHEN raw IS NULL THEN '\N'
       WHEN field = 'nettype' AND raw = 'Wifi' THEN 'wifi'
       WHEN field = 'uaos' AND starts_with(raw, 'Win') THEN 'Win'
       ELSE raw END AS normalized,
  n_rows
FROM counts
