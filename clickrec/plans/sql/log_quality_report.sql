-- Row counts of each data-quality check per raw cohort.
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
, present AS (SELECT *, eventbody IS NOT NULL AND eventbody <> '\N' AS has_body FROM flagged),
totals AS (
  SELECT cohort,
    count(*) AS "rows",
    count(*) FILTER (WHERE region IS NULL OR region = '\N') AS missing_region,
    count(*) FILTER (WHERE city IS NULL OR city = '\N') AS missing_city,
    count(*) FILTER (WHERE eventbody IS NULL OR eventbody = '\N') AS missing_eventbody,
    count(*) FILTER (WHERE nettype IS NULL OR nettype = '\N') AS missing_nettype,
    count(*) FILTER (WHERE title IS NULL OR title = '\N') AS missing_title,
    count(*) FILTER (WHERE uadevice IS NULL OR uadevice = '\N') AS missing_uadevice,
    count(*) FILTER (WHERE uaos IS NULL OR uaos = '\N') AS missing_uaos,
    count(*) FILTER (WHERE has_body AND len(entries) < 7) AS short_body,
    count(*) FILTER (WHERE has_body AND module IS NULL) AS no_module,
    count(*) FILTER (WHERE is_click AND product_id IS NULL) AS click_no_product,
    count(*) FILTER (WHERE substring(eventtime, 1, 4) || substring(eventtime, 6, 2) || substring(eventtime, 9, 2) <> CAST("date" AS VARCHAR)) AS late_filed,
    count(*) FILTER (WHERE "date" >= 20200421) AS label_period
  FROM present GROUP BY cohort
),
repeats AS (
  SELECT cohort, CAST(sum(c - 1) AS BIGINT) AS repeated_rows FROM (
    SELECT cohort, count(*) AS c FROM raw
    GROUP BY cohort, region, city, eventbody, eventname, eventtime, lat, lgt, nettype, title,
      uadevice, uaos, userid, "date") GROUP BY cohort
)
SELECT cohort, check_name, CAST(n AS BIGINT) AS n FROM (
  UNPIVOT (SELECT t.*, r.repeated_rows FROM totals t JOIN repeats r USING (cohort))
  ON COLUMNS(* EXCLUDE (cohort)) INTO NAME check_name VALUE n)
