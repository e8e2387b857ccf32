SELECT id, column_name, v FROM (
    UNPIVOT (SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM transactions)
    ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE v)
