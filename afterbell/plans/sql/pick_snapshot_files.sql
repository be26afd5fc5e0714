WITH wanted AS (
    SELECT DISTINCT folder, report_date AS as_of, unnest(['gl', 'hl', 'mcap', 'pe']) AS wanted_feed
    FROM landed_files
    WHERE feed = 'pd' AND report_date IS NOT NULL
)
SELECT wanted.folder, as_of, wanted_feed AS feed, file_id, file_name, report_date AS snapshot_date
FROM wanted
LEFT JOIN landed_files
    ON landed_files.folder = wanted.folder AND feed = wanted_feed AND report_date <= as_of
QUALIFY row_number() OVER (
    PARTITION BY wanted.folder, as_of, wanted_feed ORDER BY report_date DESC, file_id DESC) = 1
