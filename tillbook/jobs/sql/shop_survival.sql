-- Kaplan-Meier survival per format as of 31 March 2024.
WITH stays AS (
    SELECT shop_format, coalesce(left_on <= DATE '2024-03-31', false) AS departs,
           (CASE WHEN departs THEN left_on ELSE DATE '2024-03-31' END - joined_on)::INT AS tenure_days
    FROM ${clean_shops}
    WHERE joined_on <= DATE '2024-03-31' AND (left_on IS NULL OR left_on >= joined_on)
), steps AS (
    SELECT shop_format, tenure_days,
           (SELECT count(*) FROM stays s
            WHERE s.shop_format = d.shop_format AND s.tenure_days >= d.tenure_days) AS at_risk,
           count(*) AS departures
    FROM stays d
    WHERE departs
    GROUP BY shop_format, tenure_days
)
SELECT *, product(1 - departures / at_risk) OVER (PARTITION BY shop_format ORDER BY tenure_days) AS survival
FROM steps
