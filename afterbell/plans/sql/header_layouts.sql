SELECT feed, coalesce(array_to_string(header, ','), '') AS layout, count(*) AS files,
       count(DISTINCT folder) AS folders, min(report_date) AS first_date,
       max(report_date) AS last_date
FROM landed_files LEFT JOIN landed_headers USING (file_id)
WHERE feed != '' AND report_date IS NOT NULL
GROUP BY ALL
