-- Raw stage labels by frequency.
SELECT deal_stage, count(*) AS row_count FROM opportunities GROUP BY ALL
