-- 0-based text-order code and indicator name of each candidate.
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
, hist_users AS (SELECT DISTINCT userid FROM flagged WHERE cohort = 'train' AND "date" < 20200421)
, positives AS (
  SELECT DISTINCT userid, product_id FROM flagged
  WHERE cohort = 'train' AND "date" >= 20200421 AND is_click AND product_id IS NOT NULL
    AND userid IN (SELECT userid FROM hist_users)
)
, candidates AS (SELECT DISTINCT product_id FROM positives)
, labelled AS (SELECT DISTINCT userid FROM positives)
SELECT product_id, CAST(row_number() OVER (ORDER BY product_id) - 1 AS INTEGER) AS code,
  'candidate_' || product_id AS feature
FROM candidates
