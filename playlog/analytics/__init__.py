"""Reports over the stored tables, implemented as DataFrame transformations."""
