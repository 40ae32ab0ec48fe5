-- Cleaned and typed accounts.
SELECT trim(account, ' ') AS account, trim(sector, ' ') AS sector,
    CASE WHEN regexp_full_match(year_established, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(try_cast(year_established AS DECIMAL(38, 0)) AS BIGINT) END AS year_established,
    trim(revenue, ' ') AS revenue,
    CASE WHEN regexp_full_match(employees, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN try_cast(try_cast(employees AS DECIMAL(38, 0)) AS BIGINT) END AS employees,
    trim(office_location, ' ') AS office_location, trim(subsidiary_of, ' ') AS subsidiary_of
FROM accounts
WHERE accounts.account <> 'account'
