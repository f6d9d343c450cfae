"""The batch jobs that build and maintain the trips table: loading, repairing and summarising."""
