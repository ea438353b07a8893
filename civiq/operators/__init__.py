"""operators of the civiq package."""
