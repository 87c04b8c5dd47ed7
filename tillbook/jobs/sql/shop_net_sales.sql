-- Every shop's place and share within its company.
WITH totals AS (
    SELECT company, shop_id, coalesce(sum(net), 0) AS net, count(DISTINCT sale_date) AS days
    FROM ${company_lines}
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT company, shop_id, net::DOUBLE AS net_total, days,
       (row_number() OVER (PARTITION BY company ORDER BY net DESC, shop_id))::INT AS rank,
       net::DOUBLE / nullif(sum(net) OVER (PARTITION BY company), 0)::DOUBLE * 100 AS share_pct
FROM totals
