-- The cleaned roster.
SELECT trim(sales_agent, ' ') AS sales_agent, trim(manager, ' ') AS manager,
    trim(regional_office, ' ') AS regional_office
FROM sales_teams
WHERE sales_teams.sales_agent <> 'sales_agent'
