-- with: prices_long
SELECT * FROM prices_long
