-- The cleaned event table of both cohorts.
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
)
SELECT cohort, nullif(region, '\N') AS region, nullif(city, '\N') AS city,
  nullif(eventbody, '\N') AS eventbody, nullif(eventname, '\N') AS eventname,
  nullif(eventtime, '\N') AS eventtime, lat, lgt, nullif(nettype, '\N') AS nettype,
  nullif(title, '\N') AS title, nullif(uadevice, '\N') AS uadevice, nullif(uaos, '\N') AS uaos,
  userid, "date", module, product_id, city_clean, city_tier, is_click, period,
  strptime(CAST("date" AS VARCHAR), '%Y%m%d')::DATE AS event_date
FROM tiered
