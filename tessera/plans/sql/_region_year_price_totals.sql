SELECT Region, "Year", sum("Price $") AS price_sum, count("Price $") AS price_months,
       count(*) AS month_rows
FROM prices_long
GROUP BY Region, "Year"
