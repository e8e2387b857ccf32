-- with: transactions, correlation_values, correlation_matrix
SELECT * FROM correlation_matrix
