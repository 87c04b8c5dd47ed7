-- Each shop-day set against the same shop's earlier days.
WITH days AS ${shop_days}
SELECT d.shop_id, d.sale_date, d.net::DOUBLE AS net_total,
       (sum(e.net) FILTER (d.sale_date - e.sale_date < 7))::DOUBLE AS net_7d,
       (count(*) FILTER (d.sale_date - e.sale_date < 7))::INT AS days_7d,
       (sum(e.net) FILTER (e.sale_date >= date_trunc('month', d.sale_date)))::DOUBLE AS net_month_to_date,
       (sum(e.net) FILTER (d.sale_date - e.sale_date = 7))::DOUBLE AS net_week_before
FROM days d
JOIN days e ON e.shop_id = d.shop_id AND e.sale_date <= d.sale_date
GROUP BY d.shop_id, d.sale_date, d.net
