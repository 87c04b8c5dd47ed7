-- Monthly ranks, each set against the same shop's rank in the month before.
WITH ranks AS (
    SELECT company, month, shop_id, coalesce(sum(net), 0)::DOUBLE AS net_total,
           row_number() OVER (PARTITION BY company, month ORDER BY net_total DESC, shop_id) AS rank,
           count(*) OVER (PARTITION BY company, month) AS ranked_shops
    FROM ${company_lines}
    WHERE sale_date IS NOT NULL
    GROUP BY company, month, shop_id
)
SELECT r.*, p.rank - r.rank AS places_gained
FROM ranks r
LEFT JOIN ranks p ON p.company = r.company AND p.shop_id = r.shop_id AND p.month = r.month - INTERVAL 1 MONTH
