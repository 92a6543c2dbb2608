SELECT * EXCLUDE (service) FROM metered_tables WHERE service = 'green'
