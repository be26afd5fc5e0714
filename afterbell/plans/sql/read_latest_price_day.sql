WITH chosen AS (
    SELECT file_id
    FROM landed_files
    WHERE feed = 'pd' AND report_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY folder
        ORDER BY report_date DESC, len(regexp_extract(file_name, '[0-9]+')) DESC, file_id DESC) = 1
)
SELECT folder, line_no, file_id, strftime(report_date, '%d-%m-%Y') AS date_text,
       $trimmed($field(series)) AS series,
       $trimmed($field(symbol)) AS symbol,
       $trimmed($field(security)) AS security,
       $number($field(prev_cl_pr)) AS prev_cl_pr,
       $number($field(open_price)) AS open_price,
       $number($field(high_price)) AS high_price,
       $number($field(low_price)) AS low_price,
       $number($field(close_price)) AS close_price,
       $whole_number($field(net_trdqty)) AS net_trdqty
FROM data_lines SEMI JOIN chosen USING (file_id)
