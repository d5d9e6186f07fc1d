"""Readers for the warehouse tables, the daily files and the other CSV inputs."""
