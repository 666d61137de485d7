"""Jobs that audit the source before a migration and the stored documents after it."""
