-- Days more than five median absolute deviations from their shop's median, worked out in cents.
WITH days AS (SELECT shop_id, sale_date, (net * 100)::DOUBLE AS cents FROM ${shop_days}),
medians AS (SELECT shop_id, median(cents) AS middle FROM days GROUP BY shop_id HAVING count(*) >= 14),
spreads AS (
    SELECT shop_id, middle, median(abs(cents - middle)) AS mad FROM days JOIN medians USING (shop_id) GROUP BY ALL
)
SELECT shop_id, sale_date, cents / 100 AS net_total, middle / 100 AS median_net, mad / 100 AS mad_net,
       CASE WHEN cents > middle THEN 'high' ELSE 'low' END AS direction
FROM days
JOIN spreads USING (shop_id)
WHERE mad > 0 AND abs(cents - middle) > 5 * mad
