-- Once all lines have arrived, the stream's table equals the batch report.
SELECT * FROM ${report_turnover}
