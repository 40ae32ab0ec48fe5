-- uses: account_duplicate_clusters, stg_accounts, stg_opportunities
-- One merged record per cluster of accounts.
WITH keys AS (
    SELECT account_key, cluster_key, count(opportunity_id) AS deals, sum(close_value) FILTER (is_won) AS won
    FROM account_duplicate_clusters LEFT JOIN stg_opportunities ON lower(account) = account_key
    GROUP BY ALL
), ranked AS (
    SELECT cluster_key, account, nullif(sector, '') AS sector, year_established, nullif(revenue, '') AS revenue,
        employees, nullif(office_location, '') AS office_location, nullif(subsidiary_of, '') AS subsidiary_of,
        row_number() OVER (
            ORDER BY deals DESC, account, a.sector, year_established, a.revenue, employees, a.office_location,
                a.subsidiary_of
        ) AS place
    FROM (SELECT DISTINCT * FROM stg_accounts) a JOIN keys ON lower(account) = account_key
), merged AS (
    SELECT cluster_key, arg_min(COLUMNS(* EXCLUDE (cluster_key, place)), place), count(*) AS records,
        len([kinds FOR kinds IN [
            count(DISTINCT sector), count(DISTINCT year_established), count(DISTINCT revenue),
            count(DISTINCT employees), count(DISTINCT office_location), count(DISTINCT subsidiary_of)
        ] IF kinds > 1]) AS conflicts
    FROM ranked
    GROUP BY cluster_key
)
SELECT * FROM merged JOIN (
    SELECT cluster_key, sum(deals)::BIGINT AS total_deals, coalesce(sum(won), 0)::BIGINT AS won_revenue
    FROM keys
    GROUP BY ALL
) USING (cluster_key)
