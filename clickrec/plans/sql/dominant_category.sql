-- Most frequent (ties to the smallest) and greatest normalised OS and network per user.
WITH raw AS (
  SELECT 'train' AS cohort, userid, "date", nettype, uaos FROM train_log
  UNION ALL SELECT 'test', userid, "date", nettype, uaos FROM test_log
),
norm AS (
  SELECT cohort, userid,
    CASE WHEN nettype IS NULL OR nettype = '\N' THEN '\N' WHEN nettype = 'Wifi' THEN 'wifi' ELSE nettype END AS net,
    CASE WHEN uaos IS NULL OR uaos = '\N' THEN '\N' WHEN starts_with(uaos, 'Win') THEN 'Win' ELSE uaos END AS os
  FROM raw WHERE "date" < 20200421
),
os_counts AS (SELECT cohort, userid, os, count(*) AS n FROM norm GROUP BY ALL),
net_counts AS (SELECT cohort, userid, net, count(*) AS n FROM norm GROUP BY ALL),
os_pick AS (
  SELECT cohort, userid, arg_min(os, (-n, os)) AS os_mode, max(os) AS os_max
  FROM os_counts GROUP BY cohort, userid
),
net_pick AS (
  SELECT cohort, userid, arg_min(net, (-n, net)) AS net_mode, max(net) AS net_max
  FROM net_counts GROUP BY cohort, userid
)
SELECT o.cohort, o.userid, os_mode, os_max, net_mode, net_max
FROM os_pick o JOIN net_pick n ON o.cohort = n.cohort AND o.userid = n.userid
