"""Web traffic analytics: requested URLs, clients and navigation paths."""
