-- Lines at an offer's price in the 14 days after it, on days without another offer, in shops that were dearer before.
WITH offers AS (
    SELECT DISTINCT company, promo_ean, valid_from, valid_to, shelf_gross
    FROM promotions
    WHERE valid_from <= valid_to AND shelf_gross IS NOT NULL
)
SELECT o.*, l.shop_id, count(*) AS lines, max(l.sale_date - o.valid_to)::INT AS days_over
FROM offers o
JOIN ${company_lines} l ON l.company = o.company AND l.product = o.promo_ean
WHERE l.sale_date - o.valid_to BETWEEN 1 AND 14
  AND l.quantity > 0 AND l.unit_gross > 0 AND l.rounded_gross = round_even(o.shelf_gross * 100, 0) / 100
  AND NOT EXISTS (
      FROM offers other
      WHERE other.company = l.company AND other.promo_ean = l.product
        AND l.sale_date BETWEEN other.valid_from AND other.valid_to
  )
  AND 0.5 < (
      SELECT avg((earlier.rounded_gross > l.rounded_gross)::INT)
      FROM ${company_lines} earlier
      WHERE earlier.company = l.company AND earlier.shop_id = l.shop_id AND earlier.product = l.product
        AND earlier.sale_date < o.valid_from AND earlier.quantity > 0 AND earlier.unit_gross > 0
  )
GROUP BY ALL
