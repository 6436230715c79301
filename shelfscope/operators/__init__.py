"""DataFrame operators over photos, interval masks and shapes."""
