"""Column expressions shared by the jobs: aggregates, dates, predicates and business rules."""
