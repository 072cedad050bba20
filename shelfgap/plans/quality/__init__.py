"""Data quality checks for input issues that silently drop or distort a series."""
