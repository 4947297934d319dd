"""Apply and validate street changes between releases, and resolve successors of retired codes."""
