WITH vintages AS (
    SELECT date_trunc('month', originated_at)::DATE AS vintage, collection_start_at
    FROM loans
    WHERE originated_at < TIMESTAMP '2022-03-01'
), loan_months AS (
    SELECT *, unnest(range(date_diff('month', vintage, DATE '2022-03-01')))::INTEGER AS months_on_book
    FROM vintages
)
SELECT *, in_collection / loans AS share
FROM (
    SELECT vintage, months_on_book, count(*) AS loans,
           count(*) FILTER (collection_start_at < vintage + to_months(months_on_book + 1)) AS in_collection
    FROM loan_months
    GROUP BY ALL
)
