WITH members_bars AS (
    SELECT * FROM stock_bars SEMI JOIN universe USING (symbol)
),
merged AS (
    SELECT *, coalesce(earlier, 'inserted') AS origin
    FROM members_bars
    JOIN snapshots_in_force USING (trade_date)
    LEFT JOIN (SELECT symbol, snapshot_date AS mcap_date, mcap FROM caps) USING (symbol, mcap_date)
    LEFT JOIN (SELECT symbol, snapshot_date AS pe_date, adjusted_pe FROM ratios) USING (symbol, pe_date)
    LEFT JOIN (SELECT symbol, trade_date, 'replaced' AS earlier FROM stored_stock_rows) USING (symbol, trade_date)
    UNION ALL BY NAME
    SELECT *, if(symbol IN (SELECT symbol FROM universe), 'kept', 'retired') AS origin
    FROM stored_stock_rows ANTI JOIN members_bars USING (symbol, trade_date)
)
SELECT trade_date, symbol, security, $prices(), adjusted_pe, mcap, net_trdval, $averages(symbol), origin
FROM merged
