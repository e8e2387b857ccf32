-- with: transactions
SELECT * FROM transactions
