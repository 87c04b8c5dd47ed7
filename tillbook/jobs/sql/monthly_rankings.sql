-- The ten best and ten weakest shops of each company and month.
WITH totals AS (
    SELECT company, month, shop_id, coalesce(sum(net), 0)::DOUBLE AS net_total
    FROM ${company_lines}
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
), lists AS (
    SELECT *, 'top' AS side, row_number() OVER (PARTITION BY company, month ORDER BY net_total DESC, shop_id) AS rank
    FROM totals
    UNION ALL
    SELECT *, 'bottom', row_number() OVER (PARTITION BY company, month ORDER BY net_total, shop_id) FROM totals
)
SELECT company, month, side, rank::INT AS rank, shop_id, net_total FROM lists WHERE rank <= 10
