-- Users with any row before the cutoff, per cohort.
WITH raw AS (SELECT 'train' AS cohort, userid, "date" FROM train_log
             UNION ALL SELECT 'test', userid, "date" FROM test_log)
SELECT cohort, userid, count(*) AS history_rows, min("date") AS first_date, max("date") AS last_date
FROM raw WHERE "date" < 20200421 GROUP BY cohort, userid
