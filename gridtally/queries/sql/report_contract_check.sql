SELECT * FROM report_verdicts
