SELECT locationid, borough, zone_name, service_zone FROM zone_edition
