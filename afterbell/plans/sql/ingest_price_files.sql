SELECT file_id, line_no, report_date AS trade_date,
       $trimmed($field(mkt)) AS mkt,
       $trimmed($field(series)) AS series,
       $trimmed($field(symbol)) AS symbol,
       $trimmed($field(security)) AS security,
       $number($field(prev_cl_pr)) AS prev_cl_pr,
       $number($field(open_price)) AS open_price,
       $number($field(high_price)) AS high_price,
       $number($field(low_price)) AS low_price,
       $number($field(close_price)) AS close_price,
       $number($field(net_trdval)) AS net_trdval,
       $whole_number($field(net_trdqty)) AS net_trdqty,
       $field(ind_sec) AS ind_sec,
       $trimmed($field(corp_ind)) AS corp_ind,
       $whole_number($field(trades)) AS trades,
       $number($field(hi_52_wk)) AS hi_52_wk,
       $number($field(lo_52_wk)) AS lo_52_wk
FROM data_lines
WHERE feed = 'pd' AND report_date IS NOT NULL
  AND list_has_all(header, ['series', 'symbol', 'security', 'close_price'])
