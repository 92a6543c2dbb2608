SELECT service, season AS stored_season, calendar_season, count(*) AS rides FROM trips GROUP BY ALL
