-- The usable rows of the territory spreadsheet.
SELECT trim(territory, ' ') AS territory, lower(trim(office_location, ' ')) AS location_key,
    lower(trim(sector, ' ')) AS sector_key
FROM territories
WHERE territories.territory <> 'territory' AND trim(territories.territory, ' ') <> ''
