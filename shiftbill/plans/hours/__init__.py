"""Jobs on unpriced hours: the hours tables that feed billing, and overtime rule analysis."""
