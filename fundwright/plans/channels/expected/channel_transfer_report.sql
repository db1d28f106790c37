-- uses: channel_transfer_report_sql
SELECT * FROM channel_transfer_report_sql WHERE month_end_date = DATE '2024-12-31'
