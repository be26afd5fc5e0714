WITH checked AS (
    SELECT trade_date, symbol, row_id,
           prev_cl_pr + open_price + high_price + low_price + close_price IS NULL AS missing_price,
           prev_cl_pr <= 0 OR open_price <= 0 OR high_price <= 0 OR low_price <= 0
               OR close_price <= 0 AS non_positive_price,
           high_price < low_price AS high_below_low,
           open_price NOT BETWEEN low_price AND high_price
               OR close_price NOT BETWEEN low_price AND high_price AS outside_day_range,
           high_price > hi_52_wk OR low_price < lo_52_wk AS outside_52_week_range,
           net_trdqty < 0 OR net_trdval < 0 AS negative_volume,
           ind_sec IS NULL OR ind_sec != 'N' AS not_flagged_stock
    FROM stock_bars
)
SELECT trade_date, symbol, rule_name, row_id
FROM checked UNPIVOT (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (trade_date, symbol, row_id))))
WHERE is_broken
