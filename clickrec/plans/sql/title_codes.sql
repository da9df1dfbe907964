-- A 0-based code per title in binary order, with row counts per cohort.
WITH t AS (
  SELECT 'train' AS cohort, coalesce(nullif(title, '\N'), '\N') AS title FROM train_log
  UNION ALL SELECT 'test', coalesce(nullif(title, '\N'), '\N') FROM test_log
),
c AS (SELECT title, count(*) FILTER (WHERE cohort = 'train') AS n_train,
        count(*) FILTER (WHERE cohort = 'test') AS n_test FROM t GROUP BY title)
SELECT title, CAST(row_number() OVER (ORDER BY title COLLATE "binary") - 1 AS INTEGER) AS code,
  n_train, n_test FROM c
