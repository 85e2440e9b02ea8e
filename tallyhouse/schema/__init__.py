"""Table definitions: columns, constraints and storage layout."""
