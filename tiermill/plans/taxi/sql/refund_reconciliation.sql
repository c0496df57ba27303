WITH payments AS (
    SELECT DISTINCT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
           row(tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid) AS trip,
           total_amount::DECIMAL(18, 2) AS amount
    FROM taxi_trips
)
SELECT refund.pickup_month, count(*) AS refunds, sum(-refund.amount)::DOUBLE AS refunded_amount,
       count(*) FILTER (charge.amount IS NULL) AS unmatched_refunds,
       coalesce(sum(-refund.amount) FILTER (charge.amount IS NULL), 0)::DOUBLE AS unmatched_amount
FROM payments refund
LEFT JOIN payments charge
    ON charge.trip IS NOT DISTINCT FROM refund.trip AND charge.amount = -refund.amount
WHERE refund.amount < 0
GROUP BY refund.pickup_month
