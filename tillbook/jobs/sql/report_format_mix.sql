-- Active shops for every company and format, with their share of the company.
WITH clean AS ${clean_shops},
counts AS (
    SELECT c.company, f.shop_format,
           (SELECT count(*) FROM clean s
            WHERE s.company = c.company AND s.shop_format = f.shop_format AND s.left_on IS NULL) AS shops
    FROM (SELECT DISTINCT company FROM clean) c, (SELECT DISTINCT shop_format FROM clean) f
), shares AS (
    SELECT *, round_even(shops / nullif(sum(shops) OVER (PARTITION BY company), 0) * 100 * 10, 0) / 10 AS share_pct
    FROM counts
)
SELECT *, printf('%.1f', share_pct) || '%' || chr(10) || shops AS label,
       (row_number() OVER (PARTITION BY company ORDER BY shops DESC, shop_format))::INT AS position
FROM shares
