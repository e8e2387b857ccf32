-- with: transactions
SELECT CAST(CASE column_name WHEN 'id' THEN 1 WHEN 'Amount' THEN 30 WHEN 'Class' THEN 31
                 ELSE 1 + CAST(substr(column_name, 2) AS INTEGER) END AS INTEGER) AS position,
       column_name,
       CASE column_name WHEN 'id' THEN 'bigint' WHEN 'Class' THEN 'int' ELSE 'double' END
           AS data_type,
       non_null, (SELECT count(*) FROM card_transactions) AS row_count
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM transactions)
      ON COLUMNS(*) INTO NAME column_name VALUE non_null)
