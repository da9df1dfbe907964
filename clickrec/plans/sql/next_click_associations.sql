-- For each product of users' history and each product they click next: counts of users, confidence and lift.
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
)
, u AS (
  SELECT userid,
    list_distinct(list(product_id) FILTER (WHERE "date" >= 20200421 AND is_click AND product_id IS NOT NULL)) AS labels,
    coalesce(list_distinct(list(product_id) FILTER (WHERE "date" < 20200421 AND is_click AND product_id IS NOT NULL)), []::VARCHAR[]) AS products,
    count(*) FILTER (WHERE "date" < 20200421) AS hist_rows
  FROM flagged WHERE cohort = 'train' GROUP BY userid
),
users AS (SELECT userid, products, coalesce(labels, []::VARCHAR[]) AS labels FROM u WHERE hist_rows > 0),
h AS (SELECT userid, unnest(products) AS product_id FROM users),
n AS (SELECT userid, unnest(labels) AS next_product_id FROM users),
history_counts AS (SELECT product_id, count(*) AS n_history FROM h GROUP BY product_id),
next_counts AS (SELECT next_product_id, count(*) AS n_next FROM n GROUP BY next_product_id),
pairs AS (SELECT product_id, next_product_id, count(*) AS n_both FROM h JOIN n USING (userid) GROUP BY ALL)
SELECT product_id, next_product_id, n_history, n_next, n_both, n_both / n_history AS confidence,
  (n_both / n_history) / (n_next / (SELECT count(*) FROM users)) AS lift
FROM pairs JOIN history_counts USING (product_id) JOIN next_counts USING (next_product_id)
