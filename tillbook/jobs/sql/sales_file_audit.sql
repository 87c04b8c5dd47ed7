-- What became of each file in the drop folder.
SELECT f.file_name,
       CASE WHEN contains(f.file_name, '/') OR NOT ends_with(f.file_name, '.csv') THEN 'skipped'
            WHEN count(r.source_file) = 0 THEN 'rejected'
            ELSE 'loaded' END AS status,
       count(*) FILTER (is_good) AS good_records,
       count(*) FILTER (NOT is_good) AS bad_records,
       count(DISTINCT shop_id) FILTER (is_good) AS shops,
       min(sale_date) FILTER (is_good) AS first_day,
       max(sale_date) FILTER (is_good) AS last_day
FROM sales_files f
LEFT JOIN ${sales_records} r ON r.source_file = f.file_name
GROUP BY f.file_name
