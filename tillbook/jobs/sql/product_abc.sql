-- Each company's products by their cumulative share of net sales.
WITH totals AS (
    SELECT company, product, sum(net) AS sales
    FROM ${company_lines}
    WHERE product IS NOT NULL
    GROUP BY ALL
    HAVING sales > 0
), ranked AS (
    SELECT *, row_number() OVER falling AS rank, sum(sales) OVER falling AS through,
           sum(sales) OVER (PARTITION BY company) AS whole
    FROM totals
    WINDOW falling AS (PARTITION BY company ORDER BY sales DESC, product)
)
SELECT company, product, sales::DOUBLE AS net_total, rank, through::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN through - sales < whole * 0.80 THEN 'A'
            WHEN through - sales < whole * 0.95 THEN 'B'
            ELSE 'C' END AS abc
FROM ranked
