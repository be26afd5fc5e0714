-- The terms that the other statements use, as common table expressions for DuckDB.
-- A name after a dollar sign stands for one of the scalar rules in plain_sql.py.
price_lines AS (
    SELECT row_id, file_name, received_at, ind_sec,
           $file_date(file_name) AS trade_date,
           $trimmed(series) AS series,
           $trimmed(symbol) AS symbol,
           $trimmed(security) AS security,
           $trimmed(corp_ind) AS corp_ind,
           $number(prev_cl_pr) AS prev_cl_pr,
           $number(close_price) AS close_price,
           $number(open_price) AS open_price,
           $number(high_price) AS high_price,
           $number(low_price) AS low_price,
           $number(hi_52_wk) AS hi_52_wk,
           $number(lo_52_wk) AS lo_52_wk,
           $number(net_trdval) AS net_trdval,
           $whole_number(net_trdqty) AS net_trdqty,
           $whole_number(trades) AS trades
    FROM price_feed
),
measured_lines AS (
    SELECT *,
           (close_price - prev_cl_pr) / nullif(prev_cl_pr, 0) AS pct_change,
           (high_price - low_price) / nullif(close_price, 0) AS adr,
           (close_price - lo_52_wk) / nullif(hi_52_wk - lo_52_wk, 0) AS position_52w
    FROM price_lines
    WHERE trade_date IS NOT NULL
),
equity_lines AS (
    SELECT * FROM measured_lines WHERE series = 'EQ' AND symbol IS NOT NULL
),
stock_bars AS (
    SELECT * FROM equity_lines
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
),
averaged_bars AS (
    SELECT *, $averages(symbol), $exact_sums(symbol) FROM stock_bars
),
smoothed_bars AS (
    SELECT trade_date, symbol, close_price, $ema(20), $ema(50), $ema(200)
    FROM (
        SELECT *, list(close_price) FILTER (close_price IS NOT NULL)
                      OVER (PARTITION BY symbol ORDER BY trade_date) AS closes
        FROM stock_bars
    )
),
stock_returns_today AS (
    SELECT symbol, trade_date, security, close_price, position_52w, pct_change AS return_1d,
           $stock_return(7 DAY) AS return_1w,
           $stock_return(1 MONTH) AS return_1m,
           $stock_return(6 MONTH) AS return_6m,
           $stock_return(12 MONTH) AS return_1y
    FROM stock_bars today
    WHERE trade_date = (SELECT max(trade_date) FROM stock_bars)
),
index_lines AS (
    SELECT measured_lines.*, code, kind
    FROM measured_lines JOIN tracked_indices ON security = index_name
    WHERE ind_sec = 'Y' AND series IS NULL
),
index_bars AS (
    SELECT * FROM index_lines
    QUALIFY row_number() OVER (PARTITION BY security, trade_date ORDER BY row_id DESC) = 1
),
index_bars_today AS (
    SELECT * FROM index_bars WHERE trade_date = (SELECT max(trade_date) FROM index_bars)
),
change_matrix AS (
    SELECT trade_date, $matrix_cells() FROM index_lines WHERE pct_change IS NOT NULL GROUP BY ALL
),
cap_lines AS (
    SELECT $file_date(file_name) AS snapshot_date, $trimmed(series) AS series,
           $trimmed(symbol) AS symbol, $trimmed(security_name) AS security_name,
           $number(market_cap) AS mcap
    FROM mcap_feed
),
caps AS (
    SELECT *, row_number() OVER (
               PARTITION BY snapshot_date ORDER BY mcap DESC NULLS LAST, symbol)::INT AS cap_rank
    FROM (
        SELECT snapshot_date, symbol, max(mcap) AS mcap, min(security_name) AS security_name
        FROM cap_lines
        WHERE series = 'EQ' AND symbol IS NOT NULL AND snapshot_date IS NOT NULL
        GROUP BY ALL
    )
),
newest_caps AS (
    SELECT * FROM caps WHERE snapshot_date = (SELECT max(snapshot_date) FROM cap_lines)
),
universe AS (
    SELECT symbol, mcap, cap_rank FROM newest_caps WHERE cap_rank <= 1000
),
universe_bars AS (
    SELECT * FROM stock_bars JOIN universe USING (symbol)
),
ratio_lines AS (
    SELECT $file_date(file_name) AS snapshot_date, $trimmed(symbol) AS symbol,
           $number(adjusted_pe) AS adjusted_pe
    FROM pe_feed
),
ratios AS (
    SELECT snapshot_date, symbol, max(adjusted_pe) AS adjusted_pe
    FROM ratio_lines
    WHERE symbol IS NOT NULL AND snapshot_date IS NOT NULL
    GROUP BY ALL
),
newest_ratios AS (
    SELECT * FROM ratios WHERE snapshot_date = (SELECT max(snapshot_date) FROM ratio_lines)
),
snapshots_in_force AS (
    SELECT trade_date,
           (SELECT max(snapshot_date) FROM cap_lines WHERE snapshot_date <= trade_date) AS mcap_date,
           (SELECT max(snapshot_date) FROM ratio_lines WHERE snapshot_date <= trade_date) AS pe_date
    FROM (SELECT DISTINCT trade_date FROM measured_lines)
),
sectors AS (
    SELECT $trimmed(symbol) AS symbol, $trimmed(sector) AS sector
    FROM sector_map
    WHERE row_id IN (SELECT max(row_id) FROM sector_map GROUP BY $trimmed(symbol))
      AND $trimmed(sector) IS NOT NULL
),
mover_lines AS (
    SELECT $file_date(file_name) AS report_date, gain_loss, security AS security_as_sent,
           $trimmed(security) AS security, $number(close_price) AS close_price,
           $number(prev_cl_pr) AS prev_cl_pr
    FROM mover_feed
),
movers AS (
    SELECT DISTINCT * EXCLUDE (security_as_sent)
    FROM mover_lines
    WHERE gain_loss IN ('G', 'L') AND report_date IS NOT NULL
),
breakout_lines AS (
    SELECT $file_date(file_name) AS report_date, $trimmed(security) AS security,
           $number(new_price) AS new_price, $number(previous_price) AS previous_price, new_status
    FROM breakout_feed
),
newest_movers AS (
    SELECT * FROM movers
    WHERE report_date = (SELECT max(report_date) FROM mover_lines)
      AND security IN (SELECT security FROM universe_bars)
),
newest_breakouts AS (
    SELECT DISTINCT * FROM breakout_lines
    WHERE report_date = (SELECT max(report_date) FROM breakout_lines)
      AND security IN (SELECT security FROM universe_bars)
),
stored_stock_rows AS (
    SELECT * EXCLUDE (row_id), count(*) OVER (PARTITION BY symbol, trade_date) AS source_rows
    FROM (
        SELECT row_id, $exported_date(date_text) AS trade_date, $trimmed(symbol) AS symbol,
               $trimmed(security) AS security, $typed_prices(),
               $number(adjusted_pe) AS adjusted_pe, $number(mcap) AS mcap,
               $number(net_trdval) AS net_trdval
        FROM stored_stocks
    )
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
),
stored_index_rows AS (
    SELECT * EXCLUDE (row_id), (close_price - prev_cl_pr) / nullif(prev_cl_pr, 0) AS pct_change
    FROM (
        SELECT row_id, $exported_date(date_text) AS trade_date, $trimmed(security) AS security,
               $typed_prices()
        FROM stored_indices
    )
    WHERE security IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY security, trade_date ORDER BY row_id DESC) = 1
),
stock_run_day AS (
    SELECT min(trade_date) FROM price_lines
    WHERE trade_date > (SELECT max(trade_date) FROM stored_stock_rows)
),
incoming_bars AS (
    SELECT * FROM equity_lines
    WHERE ind_sec = 'N' AND symbol IN (SELECT symbol FROM stored_stock_rows)
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id DESC) = 1
),
landed_files AS (
    SELECT *, $file_date(file_name) AS report_date,
           regexp_extract(lower(file_name), '^(pd|gl|hl|mcap|pe|shortselling)') AS feed
    FROM csv_files
),
landed_lines AS (
    SELECT *, $fields(line) AS fields
    FROM (
        SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
        FROM (
            SELECT file_id, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
            FROM csv_files
        )
    )
    WHERE line != ''
),
landed_headers AS (
    SELECT file_id, [lower(coalesce($trimmed(name), '')) FOR name IN fields] AS names,
           [replace(name, ' ', '_') FOR name IN names] AS header
    FROM landed_lines
    WHERE line_no = 1
),
data_lines AS (
    SELECT * EXCLUDE (body)
    FROM landed_lines JOIN landed_headers USING (file_id) JOIN landed_files USING (file_id)
    WHERE line_no > 1 AND len(fields) <= len(header) AND $quotes_are_closed(line)
)
