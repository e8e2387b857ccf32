-- with: prices_long, region_year_price_totals
SELECT "Year", Region, avg_price, CAST(price_rank AS INTEGER) AS price_rank FROM (
    SELECT "Year", Region, price_sum / price_months AS avg_price,
           rank() OVER (PARTITION BY "Year" ORDER BY price_sum / price_months DESC) AS price_rank
    FROM region_year_price_totals WHERE price_months > 0)
WHERE price_rank <= 3
