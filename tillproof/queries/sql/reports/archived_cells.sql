SELECT * FROM weekly_report
