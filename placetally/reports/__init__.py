"""Planning reports derived from the cohort's place assignments."""
