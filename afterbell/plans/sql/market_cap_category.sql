SELECT snapshot_date, symbol, mcap, if(mcap IS NULL, NULL, cap_rank) AS cap_rank,
       $cap_category() AS cap_category
FROM caps
