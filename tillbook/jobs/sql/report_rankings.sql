-- The ten best and ten weakest shops of each company.
WITH totals AS (
    SELECT company, shop_id, coalesce(sum(net), 0)::DOUBLE AS net_total
    FROM ${company_lines}
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
), lists AS (
    SELECT *, 'top' AS side, (row_number() OVER (PARTITION BY company ORDER BY net_total DESC, shop_id))::INT AS rank,
           net_total = max(net_total) OVER (PARTITION BY company) AS is_extreme
    FROM totals
    UNION ALL
    SELECT *, 'bottom', (row_number() OVER (PARTITION BY company ORDER BY net_total, shop_id))::INT,
           net_total = min(net_total) OVER (PARTITION BY company)
    FROM totals
)
SELECT * FROM lists WHERE rank <= 10
