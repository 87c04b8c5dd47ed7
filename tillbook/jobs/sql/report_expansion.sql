-- Joins and departures per company and year.
WITH clean AS ${clean_shops},
joins AS (SELECT company, year(joined_on)::INT AS year, count(*) AS shops FROM clean GROUP BY ALL),
departures AS (
    SELECT company, year(left_on)::INT AS year, count(*) AS shops FROM clean WHERE left_on IS NOT NULL GROUP BY ALL
)
SELECT company, year, coalesce(joins.shops, 0) AS joined, coalesce(departures.shops, 0) AS departed
FROM joins
FULL JOIN departures USING (company, year)
