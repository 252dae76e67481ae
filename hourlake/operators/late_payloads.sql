-- Fetch results that landed more than 24 hours after their request.
WITH once AS (
    SELECT * FROM payloads
    QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY landed_at) = 1
)
SELECT payload_id, run_id, city_name, status,
       timezone('UTC', requested_at) AS requested_at,
       timezone('UTC', landed_at) AS landed_at,
       (epoch_us(landed_at) - epoch_us(requested_at)) / 3600000000.0 AS delay_hours
FROM once
WHERE epoch_us(landed_at) - epoch_us(requested_at) > 24 * 3600000000
