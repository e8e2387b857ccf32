-- with: transactions, correlation_values, correlation_matrix
SELECT col_a AS feature, r,
       CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, col_a) AS INTEGER) AS position
FROM correlation_matrix WHERE col_b = 'Class'
