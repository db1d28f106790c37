"""Domain-agnostic DataFrame operators for joins, sequences, versioning and graphs."""
