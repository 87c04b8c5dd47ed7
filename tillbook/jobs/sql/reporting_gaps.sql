-- Runs of network days that a shop missed. The days of one run have the same number of reports before them.
WITH reports AS ${shop_days},
owed AS (
    SELECT shop_id, sale_date
    FROM (SELECT shop_id, min(sale_date) AS began FROM reports GROUP BY shop_id)
    JOIN (SELECT DISTINCT sale_date FROM reports) ON sale_date >= began
), marked AS (
    SELECT *, count(net) OVER (PARTITION BY shop_id ORDER BY sale_date) AS reports_before
    FROM owed
    LEFT JOIN reports USING (shop_id, sale_date)
)
SELECT shop_id, min(sale_date) AS first_day, max(sale_date) AS last_day, count(*)::INT AS days,
       max(sale_date) = (SELECT max(sale_date) FROM reports) AS ongoing
FROM marked
WHERE net IS NULL
GROUP BY shop_id, reports_before
HAVING count(*) >= 3
