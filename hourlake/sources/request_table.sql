-- One request per configured location, with the requested variables in configured order.
WITH vars AS (
    SELECT string_agg(variable, ',' ORDER BY position) AS hourly
    FROM hourly_variables
    WHERE requested
)
SELECT l.city_name, l.latitude, l.longitude, v.hourly,
       7 AS past_days, 0 AS forecast_days, 'auto' AS timezone
FROM locations l, vars v
