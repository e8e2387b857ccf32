-- with: transactions, quotas, split
, stats AS (
    SELECT avg(COLUMNS(* EXCLUDE (id, "Class", split))) FROM split WHERE split = 'train'),
deviations AS (
    SELECT CASE WHEN stddev_pop(COLUMNS(* EXCLUDE (id, "Class", split))) = 0 THEN 1.0
                ELSE stddev_pop(COLUMNS(* EXCLUDE (id, "Class", split))) END
    FROM split WHERE split = 'train')
SELECT s.id, s.split,
       (s.V1 - m.V1) / d.V1 AS V1, (s.V2 - m.V2) / d.V2 AS V2, (s.V3 - m.V3) / d.V3 AS V3,
       (s.V4 - m.V4) / d.V4 AS V4, (s.V5 - m.V5) / d.V5 AS V5, (s.V6 - m.V6) / d.V6 AS V6,
       (s.V7 - m.V7) / d.V7 AS V7, (s.V8 - m.V8) / d.V8 AS V8, (s.V9 - m.V9) / d.V9 AS V9,
       (s.V10 - m.V10) / d.V10 AS V10, (s.V11 - m.V11) / d.V11 AS V11,
       (s.V12 - m.V12) / d.V12 AS V12, (s.V13 - m.V13) / d.V13 AS V13,
       (s.V14 - m.V14) / d.V14 AS V14, (s.V15 - m.V15) / d.V15 AS V15,
       (s.V16 - m.V16) / d.V16 AS V16, (s.V17 - m.V17) / d.V17 AS V17,
       (s.V18 - m.V18) / d.V18 AS V18, (s.V19 - m.V19) / d.V19 AS V19,
       (s.V20 - m.V20) / d.V20 AS V20, (s.V21 - m.V21) / d.V21 AS V21,
       (s.V22 - m.V22) / d.V22 AS V22, (s.V23 - m.V23) / d.V23 AS V23,
       (s.V24 - m.V24) / d.V24 AS V24, (s.V25 - m.V25) / d.V25 AS V25,
       (s.V26 - m.V26) / d.V26 AS V26, (s.V27 - m.V27) / d.V27 AS V27,
       (s.V28 - m.V28) / d.V28 AS V28, (s.Amount - m.Amount) / d.Amount AS Amount
FROM split AS s, stats AS m, deviations AS d
