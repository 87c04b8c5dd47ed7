-- Files whose sorted lines equal those of an earlier file.
WITH deliveries AS (
    SELECT source_file, min(received_at) AS arrival, count(*) AS lines,
           list_sort(list((shop_id, ean, quantity, vat_rate, unit_cost, unit_gross, unit_net, sale_date))) AS content
    FROM shop_sales
    GROUP BY source_file
)
SELECT source_file, first(source_file) OVER (PARTITION BY content ORDER BY arrival, source_file) AS original_file, lines
FROM deliveries
QUALIFY source_file <> original_file
