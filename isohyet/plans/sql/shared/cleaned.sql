-- All measurements, with NaN as null. It is found as text: Parquet statistics leave NaN out, and
-- DuckDB may answer isnan or a comparison from them.
SELECT id, station_id, make_timestamp(epoch_us(obs_time_utc)) AS obs_time_utc, obs_time_local,
       if(COLUMNS('^((lat|lon|solar|uv|wind_dir|humidity).*)')::VARCHAR LIKE '%nan', NULL,
          COLUMNS('^((lat|lon|solar|uv|wind_dir|humidity).*)')) AS '\1',
       qc_status,
       if(COLUMNS('^((temperature|wind_speed|wind_gust|dew|wind_chill|heat|pre).*)')::VARCHAR LIKE '%nan', NULL,
          COLUMNS('^((temperature|wind_speed|wind_gust|dew|wind_chill|heat|pre).*)')) AS '\1'
FROM measurements
