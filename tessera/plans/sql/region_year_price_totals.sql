-- with: prices_long, region_year_price_totals
SELECT * FROM region_year_price_totals
