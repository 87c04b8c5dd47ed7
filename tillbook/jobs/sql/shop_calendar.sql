-- The clean registry with the parts of its two dates.
SELECT *, year(joined_on)::INT AS joined_year, month(joined_on)::INT AS joined_month,
       year(left_on)::INT AS left_year, month(left_on)::INT AS left_month
FROM ${clean_shops}
