"""Readers and writers for raw files, warehouse tables and the shared working directory."""
