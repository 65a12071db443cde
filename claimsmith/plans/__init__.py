"""Models and jobs: staging, marts, analytics, audits, incremental loads, refresh."""
