"""Review analytics, implemented as DataFrame transformations."""
