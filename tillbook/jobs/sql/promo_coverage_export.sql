-- Promotion coverage as text.
SELECT c.shop_id AS report_shop_id,
       coalesce(promo_type, 'BRAK') AS promo_type,
       coalesce(promo_name, 'BRAK') AS promo_name,
       coalesce(valid_from::VARCHAR, 'BRAK') AS valid_from,
       coalesce(valid_to::VARCHAR, 'BRAK') AS valid_to,
       company,
       coalesce(promo_ean::VARCHAR, 'BRAK') AS promo_ean,
       coalesce(printf('%.2f', round_even(shelf_gross * 100, 0) / 100 + 0.0), 'BRAK') AS shelf_gross,
       coalesce(item_status, 'BRAK') AS item_status,
       CASE WHEN sold THEN c.shop_id::VARCHAR ELSE 'BRAK' END AS shop_id,
       coalesce(printf('%.2f', unit_gross), 'BRAK') AS unit_gross,
       coalesce(sale_date::VARCHAR, 'BRAK') AS sale_date
FROM ${report_promo_coverage} c
