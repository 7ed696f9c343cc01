"""Readers of delivered data: raw tables, landing folders and the ingest ledger."""

from tripflow.sources.raw import landing_files, new_landing_files, read_landing_files, read_landing_folder, read_raw

__all__ = ["read_raw", "read_landing_files", "read_landing_folder", "landing_files", "new_landing_files"]
