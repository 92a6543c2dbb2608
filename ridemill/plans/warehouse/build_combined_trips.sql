SELECT pickup_time, season, pickup_period, day_of_week FROM trips
