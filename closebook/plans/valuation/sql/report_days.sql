SELECT DISTINCT date_utc AS report_day FROM eod_balances
