"""Composable DataFrame transformations used to build bills."""
