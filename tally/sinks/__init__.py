"""Writers for job results and readers for what they wrote."""
