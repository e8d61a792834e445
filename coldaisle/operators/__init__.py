"""DataFrame transforms for the silver and gold layers, and skew-safe building blocks."""
