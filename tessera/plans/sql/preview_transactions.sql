SELECT 'head' AS "end", CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, *
FROM (SELECT * FROM card_transactions ORDER BY id LIMIT 5)
UNION ALL
SELECT 'tail', CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER), *
FROM (SELECT * FROM card_transactions ORDER BY id DESC LIMIT 5)
