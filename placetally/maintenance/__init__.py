"""Table maintenance jobs: loads, merges, backfills, restarts and exports."""
