-- The registry rows that count in network reports.
SELECT * FROM shops WHERE joined_on IS NOT NULL AND company IS NOT NULL AND shop_format IS NOT NULL
