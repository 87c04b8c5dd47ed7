-- Every barcode text with its value and check digit.
WITH texts AS (
    SELECT ean, product, reverse(product::VARCHAR) AS digits, count(*) AS lines, count(DISTINCT shop_id) AS shops
    FROM ${all_lines}
    WHERE ean IS NOT NULL
    GROUP BY ALL
)
SELECT ean, product,
       CASE WHEN product IS NULL THEN 'not_numeric'
            WHEN len(digits) NOT BETWEEN 7 AND 14 THEN 'other_length'
            WHEN list_sum([digits[i]::INT * if(i % 2 = 1, 1, 3) FOR i IN generate_series(1, len(digits))]) % 10 = 0
                THEN 'ok'
            ELSE 'bad_check_digit' END AS kind,
       lines, shops, greatest(count(product) OVER (PARTITION BY product), 1) AS spellings
FROM texts
