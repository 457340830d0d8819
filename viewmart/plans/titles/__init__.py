"""Entity resolution from free-text titles to games."""
