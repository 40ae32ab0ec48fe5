-- uses: stg_accounts
-- The one row that stands for each match key.
SELECT lower(account) AS account_key, *
FROM stg_accounts
QUALIFY row_number() OVER (
    PARTITION BY lower(account)
    ORDER BY account NULLS LAST, sector NULLS LAST, year_established NULLS LAST, revenue NULLS LAST,
        employees NULLS LAST, office_location NULLS LAST, subsidiary_of NULLS LAST
) = 1
