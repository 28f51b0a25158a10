SELECT inferred_route_id, strftime(make_timestamp(epoch_us(time_received)), '%Y-%m-%d %H:00:00') AS report_hour,
       count(*) AS reports, count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT inferred_trip_id) AS trips, count(DISTINCT next_scheduled_stop_id) AS stops
FROM vehicle_positions
WHERE time_received IS NOT NULL
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
GROUP BY ALL
