WITH reports AS (
    SELECT DISTINCT file_name, $trimmed(symbol_name) AS symbol,
           $month_name_date(trade_date) AS trade_date, $whole_number(quantity) AS quantity
    FROM short_sale_feed
),
days AS (
    SELECT symbol, trade_date, try_cast(sum(quantity) AS BIGINT) AS short_qty
    FROM reports
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND quantity >= 0
    GROUP BY ALL
)
SELECT symbol, trade_date, short_qty, net_trdqty, short_qty / nullif(net_trdqty, 0) AS short_share,
       short_qty * close_price AS short_value
FROM days LEFT JOIN stock_bars USING (symbol, trade_date)
