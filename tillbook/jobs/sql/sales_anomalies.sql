-- The anomalous lines, once for each registry row of their shop.
SELECT s.company, a.*
FROM ${stream_anomaly_split} a
LEFT JOIN shops s USING (shop_id)
