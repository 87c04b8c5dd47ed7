-- The stretches in which a shop's tracked columns stayed the same. A null state means absent.
WITH events AS (
    SELECT shop_id, NULL::TIMESTAMP AS valid_from, [company, shop_format, promo_standard] AS state
    FROM shops
    QUALIFY count(shop_id) OVER (PARTITION BY shop_id) = 1
    UNION ALL
    SELECT shop_id, changed_at, CASE WHEN NOT removed THEN [company, shop_format, promo_standard] END
    FROM shop_updates
    QUALIFY row_number() OVER (PARTITION BY shop_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT * FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY shop_id ORDER BY valid_from NULLS FIRST)
), stretches AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY shop_id ORDER BY valid_from NULLS FIRST) AS valid_to FROM turns
)
SELECT shop_id, (row_number() OVER (PARTITION BY shop_id ORDER BY valid_from NULLS FIRST))::INT AS version,
       state[1] AS company, state[2] AS shop_format, state[3] AS promo_standard, valid_from, valid_to
FROM stretches
WHERE state IS NOT NULL
