-- Every column but the calculation time.
SELECT * EXCLUDE (n_rows)
FROM quarterly_snapshots
