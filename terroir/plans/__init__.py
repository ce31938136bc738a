"""Domain jobs: cleaning, regions, stations, enrichment, reports, clustering,
estimates, incremental tables and whole runs, plus the DuckDB SQL that states
what the jobs return."""
