"""Back up and restore the event table, and preview the changes a restore would revert."""
