-- Each registry row once per fault.
WITH checked AS (
    SELECT *, unnest([
               CASE WHEN shop_id IS NULL THEN 'missing_id' END,
               CASE WHEN company IS NULL THEN 'missing_company' END,
               CASE WHEN shop_format IS NULL THEN 'missing_format' END,
               CASE WHEN joined_on IS NULL THEN 'missing_join_date' END,
               CASE WHEN left_on < joined_on THEN 'left_before_joined' END,
               CASE WHEN listings > 1 THEN 'repeated_id' END
           ]) AS issue
    FROM (SELECT *, count(shop_id) OVER (PARTITION BY shop_id) AS listings FROM shops)
)
SELECT issue, shop_id, shop_name, company, shop_format, joined_on, left_on FROM checked WHERE issue IS NOT NULL
