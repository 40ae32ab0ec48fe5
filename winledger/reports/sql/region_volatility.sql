-- uses: quarter_region_rank
-- Each office's swing around the quarterly mean.
SELECT regional_office, count(*) AS quarters,
    min(variance_from_quarter_avg) AS min_deviation, max(variance_from_quarter_avg) AS max_deviation,
    round(max_deviation - min_deviation, 1) AS swing,
    first(deal_close_quarter ORDER BY variance_from_quarter_avg, deal_close_quarter) AS worst_quarter,
    first(deal_close_quarter ORDER BY variance_from_quarter_avg DESC, deal_close_quarter) AS best_quarter
FROM quarter_region_rank
GROUP BY regional_office
