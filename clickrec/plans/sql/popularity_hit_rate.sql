-- Hit rate at 3 of recommending train history's three most clicked products to everyone.
WITH raw AS (
  SELECT 'train' AS cohort, * FROM train_log
  UNION ALL
  SELECT 'test' AS cohort, * FROM test_log
),
split AS (
  SELECT *, string_split(eventbody, chr(2)) AS entries FROM raw
),
fields AS (
  SELECT *,
    CASE WHEN strpos(entries[4], chr(3)) > 0 THEN string_split(entries[4], chr(3))[2] END AS f3,
    CASE WHEN strpos(entries[7], chr(3)) > 0 THEN string_split(entries[7], chr(3))[2] END AS f6
  FROM split
),
parsed AS (
  SELECT *,
    CASE WHEN starts_with(f3, 'hczoi_') THEN f3 END AS module,
    CASE WHEN f3 IS NOT NULL AND regexp_full_match(f6, '[0-9]{11,14}') THEN f6 END AS product_id
  FROM fields
),
flagged AS (
  SELECT *,
    coalesce(eventname = 'h320057' AND module IN ('hczoi_good_best', 'hczoi_good_accident',
      'hczoi_good_fitness', 'hczoi_good_trip', 'hczoi_good_estate', 'hczoi_good_company',
      'hczoi_good_special'), false) AS is_click,
    CASE WHEN "date" < 20200421 THEN 'history' ELSE 'label' END AS period
  FROM parsed
),
train AS (SELECT * FROM flagged WHERE cohort = 'train'),
top3 AS (
  SELECT product_id, row_number() OVER (ORDER BY n DESC, product_id) AS r FROM (
    SELECT product_id, count(*) AS n FROM train
    WHERE is_click AND product_id IS NOT NULL AND "date" < 20200421 GROUP BY product_id)
  QUALIFY r <= 3
),
labelled AS (
  SELECT userid, list_distinct(list(product_id) FILTER (WHERE "date" >= 20200421 AND is_click AND product_id IS NOT NULL)) AS labels
  FROM train GROUP BY userid
  HAVING count(*) FILTER (WHERE "date" < 20200421) > 0
     AND count(*) FILTER (WHERE "date" >= 20200421 AND is_click AND product_id IS NOT NULL) > 0
),
per_user AS (
  SELECT userid, labels,
    CAST(len(list_intersect(labels, (SELECT list(product_id) FROM top3))) AS BIGINT) AS hits
  FROM labelled
)
SELECT (SELECT count(DISTINCT userid) FROM train WHERE "date" < 20200421) AS n_history_users,
  count(*) AS n_labelled_users,
  (SELECT count(DISTINCT p) FROM (SELECT unnest(labels) AS p FROM per_user)) AS n_candidates,
  (SELECT string_agg(product_id, ',' ORDER BY r) FROM top3) AS top_products,
  CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits,
  avg(hits / least(len(labels), 3)) AS hit_rate
FROM per_user
