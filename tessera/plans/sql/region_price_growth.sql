-- with: prices_long
SELECT a.Region, a."Date", a."Price $" AS price, b."Price $" AS price_year_before,
       a."Price $" / nullif(b."Price $", 0) - 1 AS growth
FROM (SELECT DISTINCT * FROM prices_long) AS a
JOIN (SELECT DISTINCT * FROM prices_long) AS b
  ON a.Region = b.Region AND a."Date" = b."Date" + INTERVAL 1 YEAR
WHERE a."Price $" IS NOT NULL AND b."Price $" IS NOT NULL
