-- with: transactions, correlation_values, correlation_matrix
, ranked AS (
    SELECT col_a AS feature,
           CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, col_a) AS INTEGER) AS position
    FROM correlation_matrix WHERE col_b = 'Class')
SELECT m.col_a, m.col_b, a.position AS pos_a, b.position AS pos_b, m.r
FROM correlation_matrix AS m
JOIN ranked AS a ON a.feature = m.col_a AND a.position <= 15
JOIN ranked AS b ON b.feature = m.col_b AND b.position <= 15
