"""Data sources and storage: input tables, HTTP feeds, landing files and stores."""
