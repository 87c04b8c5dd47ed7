-- The lines of the registry export in which every field fits its column.
WITH text_lines AS (SELECT line FROM registry_csv WHERE line_no <> 1)
SELECT integers[1] AS shop_id, texts[2] AS shop_name, texts[3] AS company, texts[4] AS shop_format,
       numbers[5] AS sales_area, numbers[6] AS total_area, TRY_CAST(integers[7] AS INT) AS tills,
       dates[8] AS joined_on, dates[9] AS left_on, TRY_CAST(integers[10] AS INT) AS employees,
       TRY_CAST(integers[11] AS INT) AS apprentices, texts[12] AS stock_software, texts[13] AS promo_standard
FROM ${csv_fields}
WHERE len(fields) = 13
  AND [shop_id IS NULL, sales_area IS NULL, total_area IS NULL, tills IS NULL, joined_on IS NULL, left_on IS NULL,
       employees IS NULL, apprentices IS NULL] = [texts[p] IS NULL FOR p IN [1, 5, 6, 7, 8, 9, 10, 11]]
