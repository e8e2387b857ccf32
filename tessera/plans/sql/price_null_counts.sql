SELECT column_name, missing FROM (
    UNPIVOT (SELECT count(*) - count(Region) AS Region,
                    count(*) - count(CASE WHEN isnan(COLUMNS(* EXCLUDE (Region))) THEN NULL
                                          ELSE COLUMNS(* EXCLUDE (Region)) END)
             FROM median_sale_prices)
    ON COLUMNS(*) INTO NAME column_name VALUE missing)
