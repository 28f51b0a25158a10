WITH points AS (
    SELECT vehicle_id, inferred_trip_id, time_received, max(distance_along_trip) AS distance
    FROM vehicle_positions
    WHERE vehicle_id IS NOT NULL AND inferred_trip_id IS NOT NULL
      AND time_received IS NOT NULL AND isfinite(distance_along_trip)
    GROUP BY ALL
), legs AS (
    SELECT vehicle_id, time_received, distance - lag(distance) OVER trip AS metres,
           (epoch_us(time_received) - lag(epoch_us(time_received)) OVER trip) / 1e6 AS seconds
    FROM points
    WINDOW trip AS (PARTITION BY vehicle_id, inferred_trip_id ORDER BY time_received)
    QUALIFY metres >= 0
), days AS (
    SELECT strftime(make_timestamp(epoch_us(time_received)), '%Y-%m-%d') AS report_date,
           count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT next_scheduled_stop_id) AS stops
    FROM vehicle_positions WHERE time_received IS NOT NULL GROUP BY ALL
), travel AS (
    SELECT strftime(make_timestamp(epoch_us(time_received)), '%Y-%m-%d') AS report_date,
           sum(metres) AS metres, sum(seconds) AS seconds
    FROM legs GROUP BY ALL
)
SELECT report_date, vehicles, stops, coalesce(metres, 0) AS distance_m, metres / seconds AS avg_speed_mps
FROM days LEFT JOIN travel USING (report_date)
