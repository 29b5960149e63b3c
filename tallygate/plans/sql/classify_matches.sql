SELECT row_id, run_id, status, candidate_id, amount AS supplier_amount, billing_amount,
    (amount - billing_amount)::DECIMAL(28, 6) AS variance
FROM matched_lines
