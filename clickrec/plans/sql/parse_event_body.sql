-- Module and product id of each distinct present event body.
WITH bodies AS (
  SELECT DISTINCT eventbody FROM (SELECT eventbody FROM train_log UNION ALL SELECT eventbody FROM test_log)
  WHERE eventbody IS NOT NULL AND eventbody <> '\N'
),
split AS (SELECT eventbody, string_split(eventbody, chr(2)) AS entries FROM bodies),
fields AS (
  SELECT *,
    CASE WHEN strpos(entries[4], chr(3)) > 0 THEN string_split(entries[4], chr(3))[2] END AS f3,
    CASE WHEN strpos(entries[7], chr(3)) > 0 THEN string_split(entries[7], chr(3))[2] END AS f6
  FROM split
)
SELECT eventbody, CAST(len(entries) AS INTEGER) AS n_entries,
  CASE WHEN starts_with(f3, 'hczoi_') THEN f3 END AS module,
  CASE WHEN f3 IS NOT NULL AND regexp_full_match(f6, '[0-9]{11,14}') THEN f6 END AS product_id
FROM fields
