-- uses: stg_opportunities
-- Every start of a deal paired with all deals of the account that run on that day.
WITH runs AS (
    SELECT lower(account) AS account_key, lower(sales_agent) AS rep, engage_date,
        CASE WHEN is_won OR is_lost THEN close_date ELSE DATE '9999-12-31' END AS last_day
    FROM stg_opportunities
    WHERE account <> '' AND sales_agent <> '' AND last_day >= engage_date
), starts AS (
    SELECT own.account_key, own.rep, own.started, count(*) AS running, bool_or(other.rep <> own.rep) AS contested
    FROM (SELECT account_key, rep, engage_date, count(*) AS started FROM runs GROUP BY ALL) own
    JOIN runs other
        ON other.account_key = own.account_key AND own.engage_date BETWEEN other.engage_date AND other.last_day
    GROUP BY own.account_key, own.rep, own.engage_date, own.started
)
SELECT account_key, sum(started)::BIGINT AS deals, count(DISTINCT rep) AS reps,
    coalesce(sum(started) FILTER (contested), 0)::BIGINT AS contested_deals, max(running) AS peak_running_deals
FROM starts
GROUP BY ALL
