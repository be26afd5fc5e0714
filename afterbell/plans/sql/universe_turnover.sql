WITH steps AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM cap_lines WHERE snapshot_date IS NOT NULL)
    QUALIFY previous_date IS NOT NULL
),
later AS (SELECT snapshot_date, symbol, cap_rank FROM caps JOIN steps USING (snapshot_date)),
earlier AS (
    SELECT steps.snapshot_date, symbol, cap_rank AS previous_rank
    FROM caps JOIN steps ON caps.snapshot_date = previous_date
)
SELECT snapshot_date, symbol, if(cap_rank <= 1000, 'entered', 'left') AS movement,
       cap_rank, previous_rank
FROM later FULL JOIN earlier USING (snapshot_date, symbol)
WHERE coalesce(cap_rank <= 1000, false) != coalesce(previous_rank <= 1000, false)
