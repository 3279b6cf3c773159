"""Report pipeline: select the cohort, assign each member one place, aggregate and publish."""
