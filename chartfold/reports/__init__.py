"""Reports on stays, intensive care and diagnoses."""
