"""Table schemas, table loading, CSV readers, landing and catalog registration."""
