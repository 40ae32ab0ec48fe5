-- uses: listed_accounts, territory_claims, stg_opportunities
-- Each account's deals and present territory.
SELECT account_key, (SELECT count(*) FROM stg_opportunities d WHERE lower(d.account) = account_key) AS deals,
    (SELECT min(territory) FROM territory_claims
        WHERE location_key = lower(office_location) AND sector_key = lower(sector)) AS territory
FROM listed_accounts
