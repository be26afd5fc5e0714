WITH merged AS (
    SELECT *
    FROM incoming_bars
    JOIN snapshots_in_force USING (trade_date)
    LEFT JOIN (SELECT symbol, snapshot_date AS mcap_date, mcap FROM caps) USING (symbol, mcap_date)
    LEFT JOIN (SELECT symbol, snapshot_date AS pe_date, adjusted_pe FROM ratios) USING (symbol, pe_date)
    UNION ALL BY NAME
    SELECT * FROM stored_stock_rows ANTI JOIN incoming_bars USING (symbol, trade_date)
)
SELECT trade_date, symbol, security, $prices(), adjusted_pe, mcap, net_trdval, $averages(symbol)
FROM merged
