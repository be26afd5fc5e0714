SELECT trade_date, symbol, close_price, is_fresh, ma_20, ma_50, ma_100, ma_200
FROM (
    SELECT *, received_at::DATE = (SELECT max(received_at)::DATE FROM price_feed) AS is_fresh
    FROM averaged_bars
)
QUALIFY bool_or(is_fresh) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 199 PRECEDING)
