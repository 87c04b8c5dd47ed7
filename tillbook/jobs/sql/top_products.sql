-- Each shop's ten best-selling products.
WITH totals AS (
    SELECT shop_id, product, coalesce(sum(net), 0) AS net FROM ${valid_lines} WHERE product IS NOT NULL GROUP BY ALL
)
SELECT shop_id, (row_number() OVER (PARTITION BY shop_id ORDER BY net DESC, product))::INT AS rank, product,
       net::DOUBLE AS net_total,
       net::DOUBLE / nullif(sum(net) OVER (PARTITION BY shop_id), 0)::DOUBLE * 100 AS share_pct
FROM totals
QUALIFY rank <= 10
