SELECT * FROM {{loyalty_report_run}}
UNION ALL SELECT * FROM {{delivery_report_run}}
