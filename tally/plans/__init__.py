"""Plans: end-to-end jobs and ready-to-run queries over a folder of input tables."""
