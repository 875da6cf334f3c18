-- uses: trading_client_detail, trading_client_summary, trading_product_summary
SELECT trade_date, 'trading_client_detail' AS report FROM trading_client_detail
UNION ALL
SELECT trade_date, 'trading_client_summary' FROM trading_client_summary
UNION ALL
SELECT trade_date, 'trading_product_summary' FROM trading_product_summary
