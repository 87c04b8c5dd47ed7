-- Growth over the shops with at least 15 days in a month and in the one before.
WITH months AS (
    SELECT company, shop_id, month, coalesce(sum(net), 0) AS net, count(DISTINCT sale_date) AS days
    FROM ${company_lines}
    GROUP BY ALL
    HAVING days >= 15
)
SELECT m.company, m.month, count(*) AS shops, sum(m.net)::DOUBLE AS net_total, sum(p.net)::DOUBLE AS previous_net,
       sum(m.days)::BIGINT AS shop_days, sum(p.days)::BIGINT AS previous_days,
       (net_total / shop_days) / nullif(previous_net / previous_days, 0) AS growth_index
FROM months m
JOIN months p ON p.company = m.company AND p.shop_id = m.shop_id AND p.month = m.month - INTERVAL 1 MONTH
GROUP BY m.company, m.month
