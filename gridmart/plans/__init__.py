"""Load plans: schedulable ETL jobs. Each takes its inputs and an output destination."""
