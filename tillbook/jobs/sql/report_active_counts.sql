-- Active shops per company.
SELECT company, count(*) FILTER (left_on IS NULL) AS active_shops,
       (row_number() OVER (ORDER BY company))::INT AS position
FROM ${clean_shops}
GROUP BY company
