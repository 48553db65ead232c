"""Where data comes from and goes to: source folders, the dated archive and stored tables."""
