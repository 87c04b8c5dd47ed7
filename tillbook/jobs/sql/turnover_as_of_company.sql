-- Each shop-day under the company of the last edit up to that day, or else of the registry.
SELECT d.shop_id, d.sale_date,
       CASE WHEN u.shop_id IS NULL THEN (SELECT max(s.company) FROM shops s WHERE s.shop_id = d.shop_id)
            WHEN NOT u.removed THEN u.company END AS company,
       d.net::DOUBLE AS net_total
FROM ${shop_days} d
LEFT JOIN shop_updates u ON u.shop_id = d.shop_id AND u.changed_at::DATE <= d.sale_date
QUALIFY row_number() OVER (PARTITION BY d.shop_id, d.sale_date ORDER BY u.changed_at DESC, u.change_id DESC) = 1
