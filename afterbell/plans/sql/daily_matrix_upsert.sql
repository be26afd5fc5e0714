WITH earlier AS (
    SELECT trade_date, $matrix_cells()
    FROM stored_index_rows JOIN tracked_indices ON security = index_name
    WHERE pct_change IS NOT NULL
    GROUP BY ALL
),
incoming AS (
    SELECT trade_date, $matrix_cells()
    FROM (
        SELECT * FROM index_lines
        WHERE pct_change IS NOT NULL
        QUALIFY max(row_id) OVER (PARTITION BY file_name, received_at)
              = max(row_id) OVER (PARTITION BY trade_date)
    )
    GROUP BY ALL
)
SELECT *, 'kept' AS origin FROM earlier ANTI JOIN incoming USING (trade_date)
UNION ALL SELECT *, 'replaced' FROM incoming SEMI JOIN earlier USING (trade_date)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN earlier USING (trade_date)
