"""Audits for hours and amounts that the bills silently drop, duplicate or misstate."""
