-- Which keyword rules each distinct present title matches.
WITH titles AS (
  SELECT DISTINCT title FROM (SELECT title FROM train_log UNION ALL SELECT title FROM test_log)
  WHERE title IS NOT NULL AND title <> '\N'
),
hits AS (
  SELECT t.title, r.rule,
    CASE r.kind
      WHEN 'prefix' THEN starts_with(t.title, r.pattern)
      WHEN 'contains' THEN contains(t.title, r.pattern)
      WHEN 'at' THEN substring(t.title, r.position, length(r.pattern)) = r.pattern
      WHEN 'before_last' THEN length(t.title) > length(r.pattern)
        AND substring(t.title, length(t.title) - length(r.pattern), length(r.pattern)) = r.pattern
    END AS m
  FROM titles t CROSS JOIN title_rules r
)
SELECT title,
  coalesce(bool_or(m) FILTER (WHERE rule = 'accident'), false) AS accident,
  coalesce(bool_or(m) FILTER (WHERE rule = 'shanghai'), false) AS shanghai,
  coalesce(bool_or(m) FILTER (WHERE rule = 'travel'), false) AS travel,
  coalesce(bool_or(m) FILTER (WHERE rule = 'safe'), false) AS safe,
  coalesce(bool_or(m) FILTER (WHERE rule = 'pet'), false) AS pet,
  coalesce(bool_or(m) FILTER (WHERE rule = 'home'), false) AS home,
  coalesce(bool_or(m) FILTER (WHERE rule = 'child'), false) AS child,
  coalesce(bool_or(m) FILTER (WHERE rule = 'women'), false) AS women,
  coalesce(bool_or(m) FILTER (WHERE rule = 'car'), false) AS car
FROM hits GROUP BY title
