-- Per run: responses, lower median (the ceil(n/2)-th smallest) and largest request-to-response seconds.
WITH once AS (
    SELECT * FROM payloads
    QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY landed_at) = 1
), d AS (
    SELECT run_id, (epoch_us(received_at) - epoch_us(requested_at)) / 1000000.0 AS secs
    FROM once
    WHERE received_at IS NOT NULL
), ranked AS (
    SELECT run_id, secs,
           row_number() OVER (PARTITION BY run_id ORDER BY secs) AS rk,
           count(*) OVER (PARTITION BY run_id) AS n
    FROM d
)
SELECT run_id, max(n) AS responses,
       max(secs) FILTER (WHERE rk = CAST(ceil(n / 2.0) AS BIGINT)) AS median_seconds,
       max(secs) AS max_seconds
FROM ranked
GROUP BY run_id
