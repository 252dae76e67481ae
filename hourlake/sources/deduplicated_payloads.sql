-- One row per payload_id: delivery copies are identical, so any copy will do.
SELECT payload_id, run_id, city_name, attempt,
       timezone('UTC', requested_at) AS requested_at,
       timezone('UTC', received_at) AS received_at,
       timezone('UTC', landed_at) AS landed_at,
       status, http_status, body
FROM payloads
QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY landed_at) = 1
