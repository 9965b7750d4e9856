-- Each weather answer with its arrays, its paired times and its status.
WITH answers AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS answer FROM weather_payloads
), arrays AS (
    SELECT *,
           [json_type(answer, '$.hourly.' || name) IS NOT DISTINCT FROM 'ARRAY'
            FOR name IN ['time', 'temperature_2m', 'relative_humidity_2m', 'wind_speed_10m']] AS found,
           json_extract_string(answer, '$.hourly.time[*]') AS texts,
           json_extract(answer, '$.hourly.temperature_2m[*]') AS temperatures,
           json_extract(answer, '$.hourly.relative_humidity_2m[*]') AS humidities,
           json_extract(answer, '$.hourly.wind_speed_10m[*]') AS wind_speeds,
           [len(texts), len(temperatures), len(humidities), len(wind_speeds)] AS lengths
    FROM answers
), paired AS (
    SELECT *, [{{iso_wall_time}} FOR time_text IN texts[:list_min(lengths)]] AS times FROM arrays
)
SELECT *,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN city NOT IN (SELECT city FROM cities) THEN 'unknown_city'
            WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN list_contains(found, false) THEN 'missing_array'
            WHEN list_count(times) < len(times) THEN 'bad_time'
            WHEN list_min(lengths) < list_max(lengths) THEN 'ragged'
            ELSE 'ok' END AS status
FROM paired
