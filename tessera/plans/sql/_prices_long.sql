SELECT Region, try_strptime(month, '%B_%Y') AS "Date",
       CASE WHEN isnan(price) THEN NULL ELSE price END AS "Price $",
       CAST(year(try_strptime(month, '%B_%Y')) AS INTEGER) AS "Year"
FROM (UNPIVOT (SELECT Region,
                      coalesce(COLUMNS(* EXCLUDE (Region))::DOUBLE, 'NaN'::DOUBLE)
               FROM median_sale_prices)
      ON COLUMNS(* EXCLUDE (Region)) INTO NAME month VALUE price)
