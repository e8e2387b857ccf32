-- with: permit_source, typed, staging, prices_long
SELECT * FROM (
    WITH monthly AS (
        SELECT year(permit_issued_date) * 12 + month(permit_issued_date) AS month, sum(new_units_permitted) AS units
        FROM staging GROUP BY ALL),
    once AS (SELECT DISTINCT Region, "Date", "Price $" AS price FROM prices_long WHERE "Price $" IS NOT NULL),
    pairs AS (
        SELECT a.Region, CAST(lag AS INTEGER) AS lag_months, a.price / nullif(b.price, 0) - 1 AS growth,
               CASE WHEN year(a."Date") * 12 + month(a."Date") - lag > 2012 * 12 THEN coalesce(m.units, 0) END AS units
        FROM once AS a JOIN once AS b ON a.Region = b.Region AND a."Date" = b."Date" + INTERVAL 1 YEAR
        CROSS JOIN range(0, 25) AS lags(lag)
        LEFT JOIN monthly AS m ON m.month = year(a."Date") * 12 + month(a."Date") - lag)
    SELECT Region, lag_months, count(*) FILTER (units IS NOT NULL AND growth IS NOT NULL) AS months,
           CASE WHEN count(DISTINCT units) FILTER (growth IS NOT NULL) > 1 AND count(DISTINCT growth) FILTER (units IS NOT NULL) > 1
                THEN corr(units, growth) END AS correlation
    FROM pairs GROUP BY Region, lag_months)
