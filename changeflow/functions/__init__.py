"""Column expressions shared by the jobs: keys, times, ids, JSON and text normal forms."""
