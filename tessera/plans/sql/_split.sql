SELECT t.*, CASE WHEN row_number() OVER (PARTITION BY t."Class"
                                          ORDER BY md5('42:' || CAST(t.id AS VARCHAR)), t.id)
                      <= q.quota THEN 'test' ELSE 'train' END AS split
FROM transactions AS t JOIN quotas AS q USING ("Class")
