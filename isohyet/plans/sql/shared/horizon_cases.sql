SELECT *, unnest([10, 20, 30]) AS horizon_minutes,
       unnest([target_time_10, target_time_20, target_time_30]) AS target_time,
       unnest([target_rate_10, target_rate_20, target_rate_30]) AS target_rate
FROM targeted
