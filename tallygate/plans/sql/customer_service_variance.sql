WITH per_record AS (
    SELECT customer_service_id, date_trunc('month', period_start)::DATE AS month_start, candidate_id,
        billing_amount, count(*) AS lines, sum(amount) AS cost
    FROM matched_lines WHERE status = 'auto_matched' GROUP BY ALL
), per_service AS (
    SELECT customer_service_id, month_start, sum(lines)::BIGINT AS line_count,
        sum(cost)::DECIMAL(28, 6) AS supplier_amount,
        if(count(billing_amount) = count(*), sum(billing_amount), NULL)::DECIMAL(28, 6) AS billed_amount
    FROM per_record GROUP BY ALL
)
SELECT *, (billed_amount - supplier_amount)::DECIMAL(28, 6) AS margin, margin < 0 AS below_cost FROM per_service
