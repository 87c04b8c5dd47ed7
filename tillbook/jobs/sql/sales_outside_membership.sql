-- Valid lines that the registry does not account for.
WITH judged AS (
    SELECT *, CASE
               WHEN NOT EXISTS (FROM shops s WHERE s.shop_id = l.shop_id) THEN 'unknown_shop'
               WHEN NOT EXISTS (FROM shops s WHERE s.shop_id = l.shop_id AND company IS NOT NULL) THEN 'no_company'
               WHEN sale_date IS NOT NULL AND NOT EXISTS (
                   FROM shops s
                   WHERE s.shop_id = l.shop_id AND joined_on <= sale_date AND (left_on IS NULL OR sale_date <= left_on)
               ) THEN 'not_member'
           END AS reason
    FROM ${valid_lines} l
)
SELECT shop_id, reason, count(*) AS lines, coalesce(sum(net), 0)::DOUBLE AS net_total,
       min(sale_date) AS first_day, max(sale_date) AS last_day
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
