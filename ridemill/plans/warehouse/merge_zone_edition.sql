SELECT new.*,
    CASE WHEN old.locationid IS NULL THEN 'inserted'
        WHEN old IS NOT DISTINCT FROM new THEN 'unchanged'
        ELSE 'updated' END AS action,
    old.zone_name AS previous_name
FROM zone_edition AS new
LEFT JOIN zone_lookup AS old ON old.locationid = new.locationid
UNION ALL
SELECT *, 'retained', zone_name FROM zone_lookup ANTI JOIN zone_edition USING (locationid)
