-- The lines of the promotions export in which every field fits its column.
WITH text_lines AS (SELECT line FROM promotion_csv WHERE line_no <> 1)
SELECT texts[1] AS promo_type, texts[2] AS promo_name, dates[3] AS valid_from, dates[4] AS valid_to,
       texts[5] AS company, integers[6] AS promo_ean, numbers[7] AS shelf_gross, texts[8] AS item_status
FROM ${csv_fields}
WHERE len(fields) = 8
  AND [valid_from IS NULL, valid_to IS NULL, promo_ean IS NULL, shelf_gross IS NULL]
      = [texts[p] IS NULL FOR p IN [3, 4, 6, 7]]
