-- Resent shop-days whose figures changed.
WITH original AS (
    SELECT shop_id, sale_date, coalesce(sum(gross), 0)::DOUBLE AS old_gross, coalesce(sum(net), 0)::DOUBLE AS old_net
    FROM ${valid_lines}
    GROUP BY ALL
), corrected AS (
    WITH sales AS ${winning_lines}
    SELECT shop_id, sale_date, coalesce(sum(gross), 0)::DOUBLE AS new_gross, coalesce(sum(net), 0)::DOUBLE AS new_net
    FROM ${priced_lines}
    WHERE is_valid
    GROUP BY ALL
)
SELECT shop_id, sale_date,
       CASE WHEN old_net IS NULL THEN 'inserted' WHEN new_net IS NULL THEN 'deleted' ELSE 'updated' END AS change,
       old_gross, new_gross, old_net, new_net
FROM (SELECT DISTINCT shop_id, sale_date FROM resent_sales WHERE sale_date IS NOT NULL)
LEFT JOIN original USING (shop_id, sale_date)
LEFT JOIN corrected USING (shop_id, sale_date)
WHERE old_gross IS DISTINCT FROM new_gross OR old_net IS DISTINCT FROM new_net
