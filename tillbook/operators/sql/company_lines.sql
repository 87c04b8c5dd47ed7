-- Each valid line once for every registry row that gives its shop a company.
SELECT s.company, l.*
FROM ${valid_lines} l
JOIN shops s USING (shop_id)
WHERE s.company IS NOT NULL
