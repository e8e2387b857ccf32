SELECT a.column_name AS col_a, b.column_name AS col_b,
       CASE WHEN a.column_name = b.column_name AND count(*) >= 2
                 AND var_pop(a.v) > 0 THEN 1.0
            WHEN isnan(corr(a.v, b.v)) THEN NULL
            ELSE corr(a.v, b.v) END AS r
FROM correlation_values AS a
JOIN correlation_values AS b USING (id)
GROUP BY a.column_name, b.column_name
