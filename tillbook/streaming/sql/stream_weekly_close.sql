-- On-time and late lines per shop and week.
WITH lines AS (
    SELECT *, date_trunc('week', sale_date)::DATE AS week, received_at < week + INTERVAL 10 DAY AS on_time
    FROM ${valid_lines}
    WHERE sale_date IS NOT NULL
)
SELECT shop_id, week,
       count(*) FILTER (on_time) AS closed_lines, coalesce(sum(net) FILTER (on_time), 0)::DOUBLE AS closed_net,
       count(*) FILTER (NOT on_time) AS late_lines, coalesce(sum(net) FILTER (NOT on_time), 0)::DOUBLE AS late_net
FROM lines
GROUP BY ALL
