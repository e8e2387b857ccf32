-- with: transactions, quotas, split
SELECT "Class", count(*) AS train_rows,
       sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM split WHERE split = 'train' GROUP BY "Class"
