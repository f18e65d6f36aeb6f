"""Writing tables: workspace folders, atomic publishes, merges and appends."""
