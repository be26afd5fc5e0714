WITH incoming AS (
    SELECT *
    FROM incoming_bars
    JOIN (
        SELECT trade_date AS run_day, mcap_date, pe_date
        FROM snapshots_in_force
        WHERE trade_date = (FROM stock_run_day)
    ) ON trade_date <= run_day
    LEFT JOIN (SELECT symbol, snapshot_date AS mcap_date, mcap FROM caps) USING (symbol, mcap_date)
    LEFT JOIN (SELECT symbol, snapshot_date AS pe_date, adjusted_pe FROM ratios) USING (symbol, pe_date)
),
merged AS (
    SELECT *, 'kept' AS origin FROM stored_stock_rows ANTI JOIN incoming USING (symbol, trade_date)
    UNION ALL BY NAME
    SELECT *, 'replaced' AS origin FROM incoming SEMI JOIN stored_stock_rows USING (symbol, trade_date)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS origin FROM incoming ANTI JOIN stored_stock_rows USING (symbol, trade_date)
)
SELECT trade_date, symbol, security, $prices(), adjusted_pe, mcap, net_trdval, $averages(symbol), origin
FROM merged
