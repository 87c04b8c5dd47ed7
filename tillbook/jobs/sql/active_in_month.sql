-- The members of the network in each month of the first quarter of 2024.
SELECT month, shop_id, shop_name, company, shop_format, joined_on, left_on
FROM ${clean_shops}
JOIN (VALUES (DATE '2024-01-01'), (DATE '2024-02-01'), (DATE '2024-03-01')) months(month)
  ON joined_on <= last_day(month) AND (left_on IS NULL OR left_on >= month)
