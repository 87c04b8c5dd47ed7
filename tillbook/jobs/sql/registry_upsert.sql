-- The registry after all edits.
WITH last_edits AS (
    SELECT * FROM shop_updates
    QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM shops ANTI JOIN shop_updates USING (shop_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, removed) FROM last_edits WHERE NOT removed
