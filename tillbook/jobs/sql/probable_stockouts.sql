-- Pauses in a shop's sales of a product, open ones too, that stand out at a false discovery rate of 5%.
WITH sold AS (
    SELECT shop_id, product, sale_date, coalesce(sum(net), 0) AS net
    FROM ${valid_lines}
    WHERE product IS NOT NULL AND sale_date IS NOT NULL AND quantity > 0
    GROUP BY ALL
), pauses AS (
    SELECT shop_id, product, sale_date AS last_sold, lead(sale_date) OVER (item ORDER BY sale_date) AS back_on,
           count(*) OVER item AS days_sold, sum(net) OVER item AS item_net
    FROM sold
    WINDOW item AS (PARTITION BY shop_id, product)
), measured AS (
    SELECT p.*, count(*) AS days,
           (count(*) FILTER (sale_date > last_sold AND (back_on IS NULL OR sale_date < back_on)))::INT AS missed_days
    FROM pauses p
    JOIN (SELECT DISTINCT shop_id, sale_date FROM sold) USING (shop_id)
    GROUP BY ALL
), tested AS (
    SELECT shop_id, product, last_sold, back_on, missed_days,
           list_product([(days - missed_days - i) / (days - i) FOR i IN range(days_sold)]) AS chance,
           item_net::DOUBLE / (days - missed_days) * missed_days AS lost_net
    FROM measured
)
FROM tested
WHERE chance <= (
    SELECT max(chance) FROM (FROM tested QUALIFY chance <= 0.05 * cume_dist() OVER (ORDER BY chance))
)
