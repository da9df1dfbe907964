-- Hit rate at 3 on labelled train users of the own-history-then-popularity recommender.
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
hist_users AS (SELECT DISTINCT userid FROM train WHERE "date" < 20200421),
candidates AS (
  SELECT DISTINCT product_id FROM train
  WHERE "date" >= 20200421 AND is_click AND product_id IS NOT NULL
    AND userid IN (SELECT userid FROM hist_users)
),
global_clicks AS (
  SELECT c.product_id, count(t.userid) AS global_clicks
  FROM candidates c LEFT JOIN train t ON t.product_id = c.product_id AND t.is_click AND t."date" < 20200421
  GROUP BY c.product_id
)
, labelled AS (
  SELECT userid, list_distinct(list(product_id) FILTER (WHERE "date" >= 20200421 AND is_click AND product_id IS NOT NULL)) AS labels
  FROM train GROUP BY userid
  HAVING count(*) FILTER (WHERE "date" < 20200421) > 0
     AND count(*) FILTER (WHERE "date" >= 20200421 AND is_click AND product_id IS NOT NULL) > 0
),
own AS (
  SELECT userid, product_id, count(*) AS own_clicks FROM train
  WHERE "date" < 20200421 AND is_click AND product_id IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT userid, product_id FROM (
    SELECT l.userid, g.product_id, row_number() OVER (PARTITION BY l.userid
      ORDER BY coalesce(o.own_clicks, 0) DESC, g.global_clicks DESC, g.product_id) AS rank
    FROM labelled l CROSS JOIN global_clicks g
    LEFT JOIN own o ON o.userid = l.userid AND o.product_id = g.product_id) WHERE rank <= 3
),
per_user AS (
  SELECT l.userid, l.labels, CAST(count(r.product_id) FILTER (WHERE list_contains(l.labels, r.product_id)) AS BIGINT) AS hits
  FROM labelled l LEFT JOIN ranked r ON r.userid = l.userid GROUP BY l.userid, l.labels
)
SELECT count(*) AS n_labelled_users, CAST(coalesce(sum(hits), 0) AS BIGINT) AS hits,
  avg(hits / least(len(labels), 3)) AS hit_rate
FROM per_user
