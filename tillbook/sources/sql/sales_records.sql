-- Every non-blank line of the deliveries that have all eight columns. `is_good` is null for a header.
WITH text_lines AS (
    SELECT file_name, position, regexp_replace(text, '\r\z', '') AS line
    FROM sales_files,
         unnest(string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10))) WITH ORDINALITY t(text, position)
    WHERE ends_with(file_name, '.csv') AND NOT contains(file_name, '/') AND regexp_matches(text, '\S')
), parsed AS ${csv_fields},
headers AS (
    SELECT file_name, position AS header_position, len(fields) AS width,
           [list_position(fields, name)
            FOR name IN ['Shop_ID', 'Kod', 'Ilosc', 'StawkaVAT', 'shop_zn', 'shop_sb', 'shop_sn', 'data']] AS place
    FROM parsed
    QUALIFY position = min(position) OVER (PARTITION BY file_name)
)
SELECT integers[place[1]] AS shop_id, texts[place[2]] AS ean, numbers[place[3]] AS quantity,
       numbers[place[4]] AS vat_rate, numbers[place[5]] AS unit_cost, numbers[place[6]] AS unit_gross,
       numbers[place[7]] AS unit_net, dates[place[8]] AS sale_date, file_name AS source_file,
       CASE WHEN position <> header_position THEN
           coalesce(len(fields) = width, false) AND shop_id IS NOT NULL
           AND [quantity IS NULL, vat_rate IS NULL, unit_cost IS NULL, unit_gross IS NULL, unit_net IS NULL,
                sale_date IS NULL] = [texts[p] IS NULL FOR p IN place[3:8]]
       END AS is_good
FROM parsed
JOIN headers USING (file_name)
WHERE list_count(place) = 8
