"""Expressions that normalize names into join keys."""


def remove_spaces(name: str) -> str:
    """Remove ASCII spaces, preserving tabs, non-breaking spaces, accents and punctuation."""
    return f"replace({name}, ' ', '')"


def name_key(full_name: str) -> str:
    """Lowercase a name and remove its spaces, so that ``Mary Ann  LEE`` matches ``maryann lee``."""
    return remove_spaces(f"lower({full_name})")


def name_key_from_parts(first_name: str, last_name: str) -> str:
    """Build a join key from a first and last name; null if either is null."""
    return name_key(f"concat({first_name}, {last_name})")
