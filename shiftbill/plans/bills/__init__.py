"""The weekly bills, and the jobs that publish and correct them."""
