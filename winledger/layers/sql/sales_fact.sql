-- uses: deals_with_reps, listed_products, listed_accounts
-- One wide row per deal.
SELECT d.* EXCLUDE (deal_size_category, deal_close_quarter), p.sales_price AS list_price, p.series,
    a.sector, a.year_established, a.revenue AS account_revenue, a.employees, a.office_location, a.subsidiary_of,
    deal_size_category,
    CASE WHEN days_to_close <= 30 THEN 'Fast' WHEN days_to_close <= 60 THEN 'Normal'
        ELSE 'Slow' END AS sales_cycle_category,
    deal_close_quarter
FROM deals_with_reps d
LEFT JOIN listed_products p ON p.product_key = lower(d.product)
LEFT JOIN listed_accounts a ON a.account_key = lower(d.account)
