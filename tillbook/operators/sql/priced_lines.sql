-- Adds to the relation `sales` its line totals as exact decimals, its product and whether it is valid.
SELECT *,
       CAST(round_even(unit_cost * quantity * 100, 0) AS DECIMAL(30, 0)) * 0.01 AS cost,
       CAST(round_even(unit_gross * quantity * 100, 0) AS DECIMAL(30, 0)) * 0.01 AS gross,
       CAST(round_even(unit_net * quantity * 100, 0) AS DECIMAL(30, 0)) * 0.01 AS net,
       round_even(unit_gross * 100, 0) / 100 + 0.0 AS rounded_gross,
       CASE WHEN regexp_full_match(ean, ' *[0-9]{1,18} *') THEN CAST(ean AS BIGINT) END AS product,
       CAST(date_trunc('month', sale_date) AS DATE) AS month,
       coalesce(gross < 10000, true) AS is_valid
FROM sales
