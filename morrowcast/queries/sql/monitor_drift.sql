-- uses: days=history, featured, watched=monitored_cells, drift_verdicts
SELECT * EXCLUDE (current_start, n_drifted) FROM drift_verdicts
