-- uses: stg_opportunities, listed_reps
-- Deals with the attributes of their rep, and their labels.
SELECT d.* REPLACE (coalesce(r.sales_agent, d.sales_agent) AS sales_agent), r.manager, r.regional_office,
    CASE WHEN close_value >= 30000 THEN 'Large' WHEN close_value >= 10000 THEN 'Medium'
        WHEN close_value > 0 THEN 'Small' ELSE 'Unknown' END AS deal_size_category,
    year(close_date) || '-Q' || quarter(close_date) AS deal_close_quarter
FROM stg_opportunities d
LEFT JOIN listed_reps r ON r.agent_key = lower(d.sales_agent)
