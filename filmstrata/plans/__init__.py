"""Batch jobs that process film data from API responses through the bronze, silver and gold layers."""
