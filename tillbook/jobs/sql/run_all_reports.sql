-- Control figures of the ten reports, with the CSV inputs in place of the typed tables.
WITH shops AS MATERIALIZED ${load_shop_registry},
shop_sales AS MATERIALIZED ${load_sales_files},
promotions AS MATERIALIZED ${load_promotions}
SELECT 'report_registry' AS report, count(*) AS row_count, count(DISTINCT company) AS companies,
       NULL::DOUBLE AS net_total
FROM ${report_registry}
UNION ALL SELECT 'report_expansion', count(*), count(DISTINCT company), NULL FROM ${report_expansion}
UNION ALL SELECT 'report_active_shops', count(*), count(DISTINCT company), NULL FROM ${report_active_shops}
UNION ALL SELECT 'report_active_counts', count(*), count(DISTINCT company), NULL FROM ${report_active_counts}
UNION ALL SELECT 'report_format_mix', count(*), count(DISTINCT company), NULL FROM ${report_format_mix}
UNION ALL SELECT 'report_completeness', count(*), count(DISTINCT company), NULL FROM ${report_completeness}
UNION ALL SELECT 'report_promo_coverage', count(*), count(DISTINCT company), NULL FROM ${report_promo_coverage}
UNION ALL SELECT 'report_turnover', count(*), count(DISTINCT company), sum(net_total::DECIMAL(30, 2))::DOUBLE
          FROM ${report_turnover}
UNION ALL SELECT 'report_rankings', count(*), count(DISTINCT company), sum(net_total::DECIMAL(30, 2))::DOUBLE
          FROM ${report_rankings}
UNION ALL SELECT 'report_sales_lines', count(*), count(DISTINCT company), sum(net_total::DECIMAL(30, 2))::DOUBLE
          FROM ${report_sales_lines}
