WITH chosen AS (
    SELECT file_id, folder, feed, report_date
    FROM landed_files
    WHERE report_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder, feed ORDER BY report_date DESC, file_id DESC) = 1
),
entries AS (
    SELECT folder, feed, report_date, $trimmed($field(symbol)) AS symbol,
           $trimmed($field(series)) AS series, $field(adjusted_p/e) AS pe_text,
           fields[list_position(header, 'market_cap(rs.)')] AS cap_text
    FROM data_lines SEMI JOIN chosen USING (file_id)
)
SELECT folder, symbol, mcap, adjusted_pe, mcap_date, pe_date
FROM (
    SELECT folder, symbol, report_date AS mcap_date, max($number(cap_text)) AS mcap
    FROM entries
    WHERE feed = 'mcap' AND series = 'EQ' AND symbol IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT folder, symbol, max($number(pe_text)) AS adjusted_pe
    FROM entries
    WHERE feed = 'pe'
    GROUP BY ALL
) USING (folder, symbol)
LEFT JOIN (SELECT folder, report_date AS pe_date FROM chosen WHERE feed = 'pe') USING (folder)
