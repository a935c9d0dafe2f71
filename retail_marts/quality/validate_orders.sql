SELECT raw.*, failed = '' AS is_valid, nullif(failed, '') AS failed_rules
FROM order_verdicts
