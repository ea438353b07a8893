"""sources of the civiq package."""
