SELECT "Class",
       n_c * t // n + CASE WHEN row_number() OVER (ORDER BY (n_c * t) % n DESC, "Class")
                                <= t - sum(n_c * t // n) OVER () THEN 1 ELSE 0 END AS quota
FROM (SELECT "Class", count(*) AS n_c, sum(count(*)) OVER () AS n,
             CAST(ceil(0.2 * sum(count(*)) OVER ()) AS BIGINT) AS t
      FROM transactions GROUP BY "Class")
