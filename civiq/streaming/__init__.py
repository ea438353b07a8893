"""streaming of the civiq package."""
