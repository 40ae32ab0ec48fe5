-- uses: sales_fact, orphan_name_suggestions
-- The fact with accepted suggestions in place of unknown names.
WITH reviews AS (
    SELECT dimension, lower(trim(typed_name, ' ')) AS orphan_key, is_accepted
    FROM name_reviews
    QUALIFY row_number() OVER (PARTITION BY dimension, orphan_key ORDER BY reviewed_at DESC, review_id DESC) = 1
), fixes AS (
    SELECT dimension, orphan_key, suggested_key
    FROM orphan_name_suggestions JOIN reviews USING (dimension, orphan_key)
    WHERE is_accepted
)
SELECT f.* REPLACE (
        coalesce(r.sales_agent, f.sales_agent) AS sales_agent,
        r.manager AS manager, r.regional_office AS regional_office,
        if(fp.suggested_key IS NULL, f.product, p.product) AS product, p.sales_price AS list_price, p.series AS series,
        if(fa.suggested_key IS NULL, f.account, a.account) AS account, a.sector AS sector,
        a.year_established AS year_established, a.revenue AS account_revenue, a.employees AS employees,
        a.office_location AS office_location, a.subsidiary_of AS subsidiary_of
    ),
    fr.suggested_key IS NOT NULL AS agent_repaired, fa.suggested_key IS NOT NULL AS account_repaired,
    fp.suggested_key IS NOT NULL AS product_repaired,
    if(is_won AND f.regional_office IS NULL AND r.regional_office IS NOT NULL, coalesce(close_value, 0), 0)
        AS revenue_gaining_office,
    if(is_won AND f.sector IS NULL AND a.sector IS NOT NULL, coalesce(close_value, 0), 0) AS revenue_gaining_sector,
    if(is_won AND f.list_price IS NULL AND p.sales_price IS NOT NULL, coalesce(close_value, 0), 0)
        AS revenue_gaining_price
FROM sales_fact f
LEFT JOIN (FROM fixes WHERE dimension = 'sales_teams') fr ON fr.orphan_key = lower(f.sales_agent)
LEFT JOIN (FROM fixes WHERE dimension = 'accounts') fa ON fa.orphan_key = lower(f.account)
LEFT JOIN (FROM fixes WHERE dimension = 'products') fp ON fp.orphan_key = lower(f.product)
LEFT JOIN listed_reps r ON r.agent_key = coalesce(fr.suggested_key, lower(f.sales_agent))
LEFT JOIN listed_accounts a ON a.account_key = coalesce(fa.suggested_key, lower(f.account))
LEFT JOIN listed_products p ON p.product_key = coalesce(fp.suggested_key, lower(f.product))
