-- Each company's members at the end of every month.
WITH clean AS ${clean_shops},
events AS (
    SELECT company, date_trunc('month', joined_on)::DATE AS month, 1 AS step FROM clean
    UNION ALL
    SELECT company, date_trunc('month', left_on)::DATE, -1 FROM clean WHERE left_on IS NOT NULL
), months AS (
    SELECT company,
           unnest(generate_series(min(month), (SELECT max(month) FROM events), INTERVAL 1 MONTH))::DATE AS month
    FROM events
    GROUP BY company
), movements AS (
    SELECT company, month, count(*) FILTER (step = 1) AS joined, count(*) FILTER (step = -1) AS departed
    FROM months
    LEFT JOIN events USING (company, month)
    GROUP BY ALL
)
SELECT *, (sum(joined - departed) OVER (PARTITION BY company ORDER BY month))::BIGINT AS members FROM movements
