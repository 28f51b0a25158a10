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
)
SELECT vehicle_id, to_timestamp(floor(epoch(time_received) / 300) * 300) AS window_start, count(*) AS legs,
       count(*) FILTER (metres / seconds > 15) AS excess_legs, max(metres / seconds) AS max_speed_mps
FROM legs
GROUP BY 1, 2
HAVING excess_legs > 0
