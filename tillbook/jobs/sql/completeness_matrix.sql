-- The completeness report with a column per day of the month.
WITH months AS (
    SELECT company, shop_id, date_trunc('month', sale_date)::DATE AS month,
           map_from_entries(list((day(sale_date), least(reported, 1)))) AS cells
    FROM ${report_completeness}
    GROUP BY ALL
)
SELECT company, shop_id, month,
       cells[1] AS d01, cells[2] AS d02, cells[3] AS d03, cells[4] AS d04, cells[5] AS d05,
       cells[6] AS d06, cells[7] AS d07, cells[8] AS d08, cells[9] AS d09, cells[10] AS d10,
       cells[11] AS d11, cells[12] AS d12, cells[13] AS d13, cells[14] AS d14, cells[15] AS d15,
       cells[16] AS d16, cells[17] AS d17, cells[18] AS d18, cells[19] AS d19, cells[20] AS d20,
       cells[21] AS d21, cells[22] AS d22, cells[23] AS d23, cells[24] AS d24, cells[25] AS d25,
       cells[26] AS d26, cells[27] AS d27, cells[28] AS d28, cells[29] AS d29, cells[30] AS d30,
       cells[31] AS d31
FROM months
