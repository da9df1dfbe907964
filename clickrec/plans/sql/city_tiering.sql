-- Cleaned name, tier and row count of each distinct raw city value (missing as one null row).
WITH cities AS (
  SELECT CASE WHEN city = '\N' THEN NULL ELSE city END AS city
  FROM (SELECT city FROM train_log UNION ALL SELECT city FROM test_log)
),
counts AS (SELECT city, count(*) AS n_rows FROM cities GROUP BY city),
cleaned AS (
  SELECT c.city, c.n_rows,
    CASE WHEN c.city IS NULL THEN NULL
         WHEN ends_with(c.city, '市') THEN substring(c.city, 1, length(c.city) - 1)
         ELSE coalesce(a.city, c.city) END AS city_clean
  FROM counts c LEFT JOIN city_alias a ON c.city = a.alias
)
SELECT cl.city, cl.city_clean, CAST(coalesce(t.tier, 4) AS INTEGER) AS city_tier, cl.n_rows
FROM cleaned cl LEFT JOIN city_tiers t ON cl.city_clean = t.city
