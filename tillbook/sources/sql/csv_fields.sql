-- Adds to the relation `text_lines` the list of each line's fields: as text, and as each type they fit.
-- All lists are null for a line with an unclosed quote.
WITH split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*")?([^",][^,]*)?,)+')
                THEN regexp_extract_all(line || ',', '((?:"(?:[^"]|"")*")?(?:[^",][^,]*)?),', 1) END AS raw
    FROM text_lines
), unquoted AS (
    SELECT *,
           [CASE WHEN starts_with(f, '"')
                 THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)"', 1), '""', '"')
                      || regexp_replace(f, '^"(?:[^"]|"")*"', '')
                 ELSE f END FOR f IN raw] AS fields
    FROM split
), present AS (
    SELECT *, [CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL') THEN f END FOR f IN fields] AS texts
    FROM unquoted
)
SELECT *,
       [CASE WHEN regexp_full_match(t, ' *[+-]?[0-9]+(\.0+)? *')
             THEN TRY_CAST(split_part(t, '.', 1) AS BIGINT) END FOR t IN texts] AS integers,
       [CASE WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                  AND isfinite(TRY_CAST(t AS DOUBLE))
             THEN TRY_CAST(t AS DOUBLE) END FOR t IN texts] AS numbers,
       [CASE WHEN regexp_full_match(t, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND NOT starts_with(trim(t), '0000')
             THEN TRY_CAST(t AS DATE) END FOR t IN texts] AS dates
FROM present
