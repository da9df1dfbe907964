-- Distinct city tiers, titles, networks and systems seen in each user's history.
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
cleaned AS (
  SELECT f.*, CASE WHEN f.title = '\N' THEN NULL ELSE f.title END AS title_c,
    CASE WHEN f.city IS NULL OR f.city = '\N' THEN NULL
         WHEN ends_with(f.city, '市') THEN substring(f.city, 1, length(f.city) - 1)
         ELSE coalesce(a.city, f.city) END AS city_clean
  FROM flagged f LEFT JOIN city_alias a ON f.city = a.alias
),
tiered AS (
  SELECT c.*, CAST(coalesce(t.tier, 4) AS INTEGER) AS city_tier,
    "date" < 20200421 AS hist, "date" < 20200421 AND is_click AS hc
  FROM cleaned c LEFT JOIN city_tiers t ON c.city_clean = t.city
),
title_flags AS (
  SELECT t.title, r.rule,
    bool_or(CASE r.kind
      WHEN 'prefix' THEN starts_with(t.title, r.pattern)
      WHEN 'contains' THEN contains(t.title, r.pattern)
      WHEN 'at' THEN substring(t.title, r.position, length(r.pattern)) = r.pattern
      WHEN 'before_last' THEN length(t.title) > length(r.pattern)
        AND substring(t.title, length(t.title) - length(r.pattern), length(r.pattern)) = r.pattern
    END) AS m
  FROM (SELECT DISTINCT title_c AS title FROM tiered WHERE title_c IS NOT NULL) t CROSS JOIN title_rules r
  GROUP BY t.title, r.rule
),
click_titles AS (
  SELECT DISTINCT cohort, userid, title_c AS title FROM tiered WHERE hc AND title_c IS NOT NULL
),
rule_counts AS (
  SELECT ct.cohort, ct.userid,
    count(*) FILTER (WHERE f.rule = 'accident' AND f.m) AS accident_cnt,
    count(*) FILTER (WHERE f.rule = 'shanghai' AND f.m) AS shanghai_cnt,
    count(*) FILTER (WHERE f.rule = 'travel' AND f.m) AS travel_cnt,
    count(*) FILTER (WHERE f.rule = 'safe' AND f.m) AS safe_cnt,
    count(*) FILTER (WHERE f.rule = 'pet' AND f.m) AS pet_cnt,
    count(*) FILTER (WHERE f.rule = 'home' AND f.m) AS home_cnt,
    count(*) FILTER (WHERE f.rule = 'child' AND f.m) AS child_cnt,
    count(*) FILTER (WHERE f.rule = 'women' AND f.m) AS women_cnt,
    count(*) FILTER (WHERE f.rule = 'car' AND f.m) AS car_cnt
  FROM click_titles ct LEFT JOIN title_flags f ON ct.title = f.title
  GROUP BY ct.cohort, ct.userid
),
users AS (
  SELECT cohort, userid,
    count(*) FILTER (WHERE hist) AS history_rows,
    coalesce(list_sort(list_distinct(list(product_id) FILTER (WHERE hc AND product_id IS NOT NULL))), []::VARCHAR[]) AS products,
    coalesce(CAST(min("date") FILTER (WHERE hc) % 100 AS INTEGER), 0) AS first_day,
    coalesce(CAST(max("date") FILTER (WHERE hc) % 100 AS INTEGER), 0) AS last_day,
    count(*) FILTER (WHERE hc AND module = 'hczoi_good_best') AS n_best,
    count(*) FILTER (WHERE hc AND module = 'hczoi_good_accident') AS n_accident,
    count(*) FILTER (WHERE hc AND module = 'hczoi_good_fitness') AS n_fitness,
    count(*) FILTER (WHERE hc AND module = 'hczoi_good_trip') AS n_trip,
    count(*) FILTER (WHERE hc AND module = 'hczoi_good_estate') AS n_estate,
    count(*) FILTER (WHERE hc AND module = 'hczoi_good_company') AS n_company,
    count(*) FILTER (WHERE hc AND module = 'hczoi_good_special') AS n_special,
    coalesce(list_sort(list_distinct(list(city_tier) FILTER (WHERE hist))), []::INTEGER[]) AS tiers,
    coalesce(list_sort(list_distinct(list(coalesce(title_c, '\N')) FILTER (WHERE hist))), []::VARCHAR[]) AS titles,
    coalesce(list_sort(list_distinct(list(product_id) FILTER (WHERE NOT hist AND is_click AND product_id IS NOT NULL))), []::VARCHAR[]) AS labels
  FROM tiered GROUP BY cohort, userid
),
features AS (
  SELECT u.cohort, u.userid AS user_id, products, CAST(len(products) AS BIGINT) AS n_products,
    first_day, last_day, n_best, n_accident, n_fitness, n_trip, n_estate, n_company, n_special,
    coalesce(accident_cnt, 0) AS accident_cnt, coalesce(shanghai_cnt, 0) AS shanghai_cnt,
    coalesce(travel_cnt, 0) AS travel_cnt, coalesce(safe_cnt, 0) AS safe_cnt,
    coalesce(pet_cnt, 0) AS pet_cnt, coalesce(home_cnt, 0) AS home_cnt,
    coalesce(child_cnt, 0) AS child_cnt, coalesce(women_cnt, 0) AS women_cnt,
    coalesce(car_cnt, 0) AS car_cnt,
    CAST(len(list_filter(products, p -> substring(p, 3, 2) = '18')) AS BIGINT) AS year_18,
    CAST(len(list_filter(products, p -> substring(p, 3, 2) = '19')) AS BIGINT) AS year_19,
    CAST(len(list_filter(products, p -> substring(p, 3, 2) = '20')) AS BIGINT) AS year_20,
    tiers, titles, CAST(len(titles) AS BIGINT) AS n_titles, labels
  FROM users u LEFT JOIN rule_counts r ON u.cohort = r.cohort AND u.userid = r.userid
  WHERE u.history_rows > 0
)
SELECT cohort, userid, titles, CAST(len(titles) AS BIGINT) AS n_titles, tiers,
  nettypes, CAST(len(nettypes) AS BIGINT) AS n_nettypes, oses, CAST(len(oses) AS BIGINT) AS n_oses
FROM (
  SELECT cohort, userid,
    list_sort(list_distinct(list(coalesce(title_c, '\N')))) AS titles,
    list_sort(list_distinct(list(city_tier))) AS tiers,
    list_sort(list_distinct(list(CASE WHEN nettype IS NULL OR nettype = '\N' THEN '\N'
      WHEN nettype = 'Wifi' THEN 'wifi' ELSE nettype END))) AS nettypes,
    list_sort(list_distinct(list(CASE WHEN uaos IS NULL OR uaos = '\N' THEN '\N'
      WHEN starts_with(uaos, 'Win') THEN 'Win' ELSE uaos END))) AS oses
  FROM tiered WHERE hist GROUP BY cohort, userid
)
