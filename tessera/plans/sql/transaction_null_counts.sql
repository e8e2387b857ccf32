-- with: transactions
SELECT column_name, missing FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM transactions)
    ON COLUMNS(*) INTO NAME column_name VALUE missing)
