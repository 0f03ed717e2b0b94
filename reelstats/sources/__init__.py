"""Input file readers and storage for the tables and models that jobs maintain."""
