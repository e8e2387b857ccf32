-- with: transactions, quotas, split
SELECT count(*) FILTER (WHERE "Class" = 0) AS train_negatives,
       count(*) FILTER (WHERE "Class" = 1) AS train_positives,
       count(*) FILTER (WHERE "Class" = 0) / count(*) FILTER (WHERE "Class" = 1)
           AS scale_pos_weight
FROM split WHERE split = 'train'
