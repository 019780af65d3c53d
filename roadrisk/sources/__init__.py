"""Reading and writing: raw party files, stored tables, spreadsheet exports and shared scratch space."""
