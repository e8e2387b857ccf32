-- with: transactions, quotas, split
SELECT id, "Class", split FROM split
