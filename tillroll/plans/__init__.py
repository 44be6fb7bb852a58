"""Batch jobs that load bronze, build silver and gold, and keep them up to date."""
