-- From received lines to reported turnover. The effect of repeated registry rows is what the join adds.
WITH lines AS ${all_lines},
reported AS (SELECT * FROM ${company_lines} WHERE sale_date IS NOT NULL),
assigned AS (SELECT shop_id FROM shops WHERE company IS NOT NULL),
usable AS (SELECT * FROM lines WHERE is_valid AND sale_date IS NOT NULL),
entries AS (
    SELECT month, 1 AS position, 1 AS sign, net FROM lines
    UNION ALL SELECT month, 2, -1, net FROM lines WHERE NOT is_valid
    UNION ALL SELECT month, 3, -1, net FROM lines WHERE is_valid AND sale_date IS NULL
    UNION ALL SELECT month, 4, -1, net FROM usable ANTI JOIN assigned USING (shop_id)
    UNION ALL SELECT month, 5, -1, net FROM usable SEMI JOIN assigned USING (shop_id)
    UNION ALL SELECT month, 5, 1, net FROM reported
    UNION ALL SELECT month, 6, 1, net FROM reported
    UNION ALL SELECT DISTINCT month, unnest([1, 2, 3, 4, 5, 6]), 0, 0 FROM lines
)
SELECT month, position,
       ['received', 'anomalies', 'undated', 'no_company', 'repeated_in_registry', 'reported'][position] AS step,
       sum(sign)::BIGINT AS lines, sum(sign * net)::DOUBLE AS net_total
FROM entries
GROUP BY month, position
