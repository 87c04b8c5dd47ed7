-- Member days and reported days in the first quarter of 2024.
WITH member_days AS (
    SELECT DISTINCT company, shop_id, day::DATE AS sale_date
    FROM ${clean_shops}
    JOIN generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) days(day)
      ON day >= joined_on AND (left_on IS NULL OR day <= left_on)
    WHERE shop_id IS NOT NULL
)
SELECT company, shop_id, date_trunc('month', sale_date)::DATE AS month, count(*)::INT AS days_expected,
       count(net)::INT AS days_reported, count(net) / count(*) AS completeness
FROM member_days
LEFT JOIN ${shop_days} USING (shop_id, sale_date)
GROUP BY ALL
