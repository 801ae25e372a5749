SELECT station_id, id, obs_time_local, obs_date + age::INTEGER AS latest_date FROM dated
