-- uses: net_open_positions_report, daily_mark_table
WITH exposures AS (
    SELECT report_day, account, underlying, sum(notional) AS exposure
    FROM net_open_positions_report WHERE underlying IS NOT NULL GROUP BY ALL
), scenarios AS (
    SELECT mark_date AS scenario FROM daily_mark_table
    INTERSECT
    SELECT mark_date + 1 FROM daily_mark_table
), profits AS (
    SELECT report_day, account, scenario,
           sum(exposure * if(a.mark > 0 AND b.mark > 0, b.mark / a.mark - 1, 0)) AS profit
    FROM exposures
    JOIN scenarios ON scenario BETWEEN report_day - 364 AND report_day
    LEFT JOIN daily_mark_table a ON a.currency = underlying AND a.mark_date = scenario - 1
    LEFT JOIN daily_mark_table b ON b.currency = underlying AND b.mark_date = scenario
    GROUP BY ALL
)
SELECT report_day, account, count(*) AS scenario_count, min(profit) AS worst_pnl,
       list(profit ORDER BY profit)[(count(*) + 19) // 20] AS pnl_5pct, max(profit) AS best_pnl
FROM profits GROUP BY report_day, account
