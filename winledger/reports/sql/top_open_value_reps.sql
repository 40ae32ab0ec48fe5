-- uses: rep_results
-- The ten reps with the most open value.
SELECT sales_agent, open_deals, open_value, avg_order_value
FROM rep_results
WHERE open_deals > 0
ORDER BY open_value DESC NULLS LAST, sales_agent NULLS LAST
LIMIT 10
