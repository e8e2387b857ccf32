SELECT id, CASE WHEN isnan(COLUMNS(* EXCLUDE (id, "Class"))) THEN NULL
                ELSE COLUMNS(* EXCLUDE (id, "Class")) END,
       "Class"
FROM card_transactions
