"""End-to-end batch jobs: loads, the churn scoring run and the dashboard refresh."""
