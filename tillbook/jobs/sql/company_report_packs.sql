-- Per company, the rows and totals of each report in its pack. A price is above from 11 cents over the shelf price.
WITH packed AS (
    SELECT company, 'report_registry' AS report, NULL::DOUBLE AS net_total FROM ${report_registry}
    UNION ALL SELECT company, 'report_expansion', NULL FROM ${report_expansion}
    UNION ALL SELECT company, 'report_format_mix', NULL FROM ${report_format_mix}
    UNION ALL SELECT company, 'report_turnover', net_total FROM ${report_turnover}
    UNION ALL SELECT company, 'report_rankings', net_total FROM ${report_rankings}
    UNION ALL SELECT company, 'report_sales_lines', net_total FROM ${report_sales_lines}
    UNION ALL SELECT company, 'report_promo_coverage', NULL FROM ${report_promo_coverage}
    UNION ALL SELECT company, 'promo_price_compliance', NULL FROM ${promo_price_compliance}
), overcharged AS (
    SELECT p.company, count(*) AS lines
    FROM (SELECT DISTINCT * FROM promotions) p
    JOIN ${company_lines} l ON l.company = p.company AND l.product = p.promo_ean
    WHERE l.sale_date BETWEEN p.valid_from AND p.valid_to
      AND round_even(l.unit_gross * 100, 0) - round_even(p.shelf_gross * 100, 0) > 10
    GROUP BY ALL
), expected AS (
    SELECT DISTINCT company,
           unnest(['report_registry', 'report_expansion', 'report_format_mix', 'report_turnover', 'report_rankings',
                   'report_sales_lines', 'report_promo_coverage', 'promo_price_compliance']) AS report
    FROM shops
    WHERE company IS NOT NULL
)
SELECT e.company, e.report, count(p.report) AS row_count, sum(net_total::DECIMAL(30, 2))::DOUBLE AS net_total,
       max(coalesce(o.lines, 0)) FILTER (p.report = 'promo_price_compliance') AS lines_above
FROM expected e
LEFT JOIN packed p ON p.company = e.company AND p.report = e.report
LEFT JOIN overcharged o ON o.company = e.company
GROUP BY ALL
